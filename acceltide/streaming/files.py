"""Shared helpers for file-fed streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def landed_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files landing below ``path`` (any folder depth).

    Each file is read once; the checkpoint of the query that consumes the
    stream records which files were taken, so a restart resumes after them.
    Landed files must get new names: a file rewritten at the same path is not
    read again."""
    reader = (spark.readStream.format(fmt).schema(schema)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, surfacing its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def path_exists(spark: SparkSession, path: str, recursive: bool = False) -> bool:
    """Whether a stored table (or, with ``recursive``, any landed file below
    the folder) exists; a missing folder reads as no table."""
    try:
        spark.read.option("recursiveFileLookup", str(recursive).lower()).parquet(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def read_partitions(spark: SparkSession, table: str, column: str, values, prefix: str = "") -> DataFrame:
    """Read only the partitions ``column=value`` of a partitioned table.

    Naming the partition folders avoids listing every partition of a long
    history on each micro-batch; ``basePath`` keeps the partition columns."""
    paths = [f"{table}/{prefix}{column}={v}" for v in values]
    return spark.read.option("basePath", table).parquet(*paths)
