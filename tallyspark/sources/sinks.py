"""Writers: CSV and Parquet exports, partitioned tables and JSON feeds.

Every writer sets its options on the write itself, so it does not depend on
(or change) the session's settings.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.sources.masters import CSV_READ_OPTIONS

# Zone-less timestamps keep every microsecond in text form.
_TS_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Target size of one written file; adaptive execution splits or merges the
# write partitions toward it (see ``_balanced``).
MAX_RECORDS_PER_FILE = 5_000_000

# Fields may hold line breaks, so one task reads a CSV file as a whole: some 60 MB of
# ledger lines.
CSV_ROWS_PER_FILE = 250_000


def _csv_options(base: dict[str, str]) -> dict[str, str]:
    return {**base, "timestampNTZFormat": _TS_TEXT, "timestampFormat": _TS_TEXT}


_NEEDS_QUOTES = r'[,"\r\n]|(?U)^\s|(?U)\s$'


def _csv_text(col: str, dtype: T.DataType) -> Column:
    """One CSV field: null as an empty unquoted field, the empty string and
    any text holding a comma, quote, line break or leading or trailing white
    space quoted, with inner quotes doubled."""
    c = F.col(f"`{col}`")
    if isinstance(dtype, T.TimestampNTZType | T.TimestampType):
        text = F.date_format(c, _TS_TEXT)
    elif isinstance(dtype, T.ArrayType | T.MapType | T.StructType | T.BinaryType):
        raise TypeError(f"column {col} of type {dtype.simpleString()} has no CSV form")
    else:
        text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (F.when(c.isNull(), F.lit(""))
            .when((text == "") | text.rlike(_NEEDS_QUOTES), quoted)
            .otherwise(text))


def write_csv(df: DataFrame, path: str, rows_per_file: int = CSV_ROWS_PER_FILE) -> None:
    """Write ``df`` as UTF-8 CSV files with a header line, replacing ``path``.

    Fields holding a comma, quote, line break or leading or trailing white
    space are quoted with inner quotes doubled; white space is never trimmed;
    null is an empty unquoted field and the empty string ``""``. Lines are
    built with Spark SQL expressions; a task begins a new file, with the header line,
    after every ``rows_per_file`` rows. :func:`read_csv` reads the files back to the same rows.
    """
    header = ",".join(f'"{n}"' if re.search(r'[,"\r\n]|^\s|\s$', n) or not n else n
                      for n in (n.replace('"', '""') for n in df.columns))
    fields = [_csv_text(f.name, f.dataType) for f in df.schema.fields]
    lines = df.select(F.concat_ws(",", *fields).alias("value"))

    # The low 33 bits of this id count a task's rows; each file takes the header and its rows.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % rows_per_file == 0
    headed = lines.select(F.explode(F.when(first, F.array(F.lit(header), "value"))
                                    .otherwise(F.array("value"))).alias("value"))
    (headed.write.mode("overwrite").option("lineSep", "\n").option("maxRecordsPerFile", rows_per_file + 1)
     .text(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` against a declared schema."""
    return spark.read.options(**_csv_options(CSV_READ_OPTIONS)).schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write unpartitioned Snappy Parquet, replacing whatever ``path`` held."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def _balanced(df: DataFrame, by: Sequence[str], files_per_partition: int | None = None
              ) -> DataFrame:
    """Arrange rows for a partitioned write.

    By default a REBALANCE hint lets adaptive execution split a large month
    over several tasks and merge small months, instead of one task (and one
    huge file) per month as ``repartition(year, month)`` would give. With
    ``files_per_partition`` each partition value is spread over up to that
    many tasks (and files) by a hash of the whole row; adaptive execution may
    still merge small ones.
    """
    if files_per_partition:
        spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]),
                        F.lit(files_per_partition))
        return df.repartition(*[F.col(c) for c in by], spread)
    return df.hint("rebalance", *by)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = ("year", "month"),
                      files_per_partition: int | None = None) -> None:
    """Write ``df`` into a Hive-partitioned Parquet table, replacing only the
    partitions present in ``df`` (dynamic partition overwrite); partitions
    absent from the batch keep their files. A batch must therefore hold whole
    partitions. ``files_per_partition`` fixes the number of files per
    partition (see ``_balanced``).
    """
    (_balanced(df, by, files_per_partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .option("compression", "snappy")
     .partitionBy(*by).parquet(path))


def overwrite_table(df: DataFrame, path: str, by: Sequence[str] = ("year", "month"),
                    fmt: str = "parquet", files_per_partition: int | None = None) -> None:
    """Replace a whole partitioned table, data and schema, with ``df``.

    With Parquet the replacement is not transactional: readers running during
    the write may see a partial table. ``fmt="delta"`` uses Delta Lake's
    atomic overwrite when its package is on the classpath.
    """
    writer = (_balanced(df, by, files_per_partition).write.mode("overwrite")
              .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
              .partitionBy(*by))
    if fmt == "delta":
        writer.format("delta").option("overwriteSchema", "true").save(path)
    else:
        (writer.format(fmt).option("partitionOverwriteMode", "static")
         .save(path))


def export_json_records(df: DataFrame, path: str) -> None:
    """Write report rows as JSON records, one object per line, keys equal to
    the column names; decimals are written as JSON numbers and nulls as ``null``."""
    (df.write.mode("overwrite").option("encoding", "UTF-8").option("ignoreNullFields", "false")
     .json(path))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON records back with the report's schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
