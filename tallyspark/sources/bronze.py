"""The raw (Bronze) ledger reader."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import read_metadata
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.schemas import BRONZE_LEDGER
from tallyspark.session import checkpoint_dir, path_exists

#: So few files are opened one by one, which is faster than a job.
FEW_FILES = 8


class SchemaDriftError(ValueError):
    """The stored files do not carry the declared columns and types."""


def verify_schema(found: T.StructType, declared: T.StructType) -> None:
    """Raise when a declared column is missing, renamed or retyped.

    Spark fills a missing column with nulls when a schema is imposed on read,
    so the stored schema is compared first.
    """
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"column {field.name} is {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    extra = [n for n in stored if n not in {f.name for f in declared.fields}]
    if extra:
        problems.append(f"undeclared columns {extra}")
    if problems:
        raise SchemaDriftError("; ".join(problems))


def _layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The Parquet schema of each file, as text. A file that Arrow cannot reach
    gets its own name instead, so that Spark looks into it."""
    for batch in batches:
        layouts = []
        for path in batch.column("path").to_pylist():
            try:
                storage, name = FileSystem.from_uri(path.removeprefix("file:"))
                layouts.append(str(read_metadata(name, filesystem=storage).schema).partition("\n")[2])
            except (OSError, ValueError, NotImplementedError):
                layouts.append(path)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(layouts, pa.string())], [*batch.schema.names, "layout"])


def _new_files(spark: SparkSession, path: str, checked: str | None) -> DataFrame:
    """Name, time and size of the files under ``path`` that ``checked`` does not list."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select("path", "modificationTime", "length"))
    if checked and path_exists(spark, f"{checked}/_SUCCESS"):
        files = files.join(spark.read.parquet(checked), files.columns, "left_anti")
    return files


def read_bronze(spark: SparkSession, path: str, schema: T.StructType = BRONZE_LEDGER,
                checked: str | None = None) -> DataFrame:
    """Read the Bronze ledger against its declared schema, refusing drift.

    The footer of every file is checked first: in tasks of one job, after which only
    one file of each layout found is compared with the declaration. ``checked`` may
    name a folder that lists the files found right; later reads then check new or
    replaced files only. The rows are read lazily with the declared schema, so filters
    and column pruning still reach the Parquet scan.
    """
    def verify(file: str) -> None:
        try:
            verify_schema(spark.read.parquet(file).schema, schema)
        except SchemaDriftError as drift:
            raise SchemaDriftError(f"{file}: {drift}") from None

    rows = spark.read.schema(schema).parquet(path)
    files = rows.inputFiles()
    if len(files) > FEW_FILES or checked:
        checkpoint_dir(spark)
        tasks = min(len(files) or 1, 4 * spark.sparkContext.defaultParallelism)
        found = _new_files(spark, path, checked).coalesce(tasks).mapInArrow(
            _layouts, "path string, modificationTime timestamp, length long, layout string").checkpoint()
        files = [row[0] for row in found.groupBy("layout").agg(F.min("path")).select("min(path)").collect()]
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(verify, files))
    if checked and files:
        found.drop("layout").coalesce(1).write.mode("append").parquet(checked)
    return rows
