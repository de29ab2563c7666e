"""tallyspark: a general-ledger lakehouse on Apache Spark.

The package posts business events as balanced multi-currency journal entries,
cleanses and deduplicates the raw (Bronze) ledger into a partitioned Silver
table, models it as a star schema with exact decimal money, audits double-entry
balance and key integrity, and reports profit and loss, entity margins,
cost-centre spend and monthly trends.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst prunes columns, pushes filters into the Parquet
scans and plans joins; the layers are:

* ``tallyspark.functions`` - column expressions (Unicode strip, exact money,
  hashed keys, date parts, side-split measures);
* ``tallyspark.sources`` - readers and writers (Bronze, masters, Silver, CSV,
  Parquet, partitioned tables, catalog registration, JSON feeds);
* ``tallyspark.operators`` - cleansing, posting, star schema, reports, audits;
* ``tallyspark.plans`` - the end-to-end loads (Bronze to Silver, incremental
  upserts, Gold build and publication, report refresh, event posting);
* ``tallyspark.streaming`` - Structured Streaming versions of the loads;
* ``tallyspark.tasks`` - ready-to-run jobs over a folder of landing tables.
"""

__version__ = "0.1.0"
