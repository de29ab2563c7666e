"""Ledger operators: cleansing, posting, star schema, reports and audits."""
