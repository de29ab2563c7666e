"""Master tables exported as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV dialect of the files ``sinks.write_csv`` writes: header line, UTF-8,
# fields quoted with '"' and inner quotes doubled, white space kept as it is,
# null as an empty unquoted field and the empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On read, the parser hands an unquoted empty field over as ``nullValue`` and
# a quoted one ("") as ``emptyValue``; a marker that cannot occur in the data
# keeps the two apart (Spark maps a field equal to nullValue to null).
_NULL_MARK = "\u0000null\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": _NULL_MARK, "emptyValue": "",
                    "mode": "FAILFAST"}

def read_master_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a master table exported as CSV against a declared schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
