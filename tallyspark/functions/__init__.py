"""Column expressions shared by the operators; all are JVM-side built-ins."""

from tallyspark.functions.dates import date_parts, parse_date, parse_timestamp_ntz
from tallyspark.functions.keys import hash_key, line_key
from tallyspark.functions.money import (
    credit_amount,
    debit_amount,
    div_half_up,
    net_amount,
    reciprocal_half_up,
    to_money,
    to_rate,
    to_total,
)
from tallyspark.functions.text import strip_upper, ustrip

__all__ = [
    "credit_amount", "date_parts", "debit_amount", "div_half_up", "hash_key",
    "line_key", "net_amount", "parse_date", "parse_timestamp_ntz",
    "reciprocal_half_up", "strip_upper", "to_money", "to_rate", "to_total",
    "ustrip",
]
