"""Loading landed tables and checking their columns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Columns every on-demand observation table must carry.
ONDEMAND_REQUIRED = ["timestamp_utc", "cloud", "region", "accelerator_type",
                     "accelerator_model", "accelerator_count", "price_per_accel_hour"]

# Columns every spot observation table must carry.
SPOT_REQUIRED = ["timestamp_utc", "cloud", "pricing_type", "region", "instance_type",
                 "accelerator_type", "accelerator_model", "accelerator_count",
                 "price_hour_spot", "price_per_accel_hour_spot"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table from a folder of tables.

    Landed times are UTC wall-clock values. The session time zone is pinned
    to UTC (day boundaries, parsing and formatting depend on it), and
    top-level timestamps stored without a zone are read as UTC instants, so
    date and interval arithmetic treat every time the same way."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return as_utc_instants(spark.read.parquet(table_path(tables_dir, name)))


def as_utc_instants(df: DataFrame) -> DataFrame:
    """Cast top-level TIMESTAMP_NTZ columns to TIMESTAMP."""
    ntz = {f.name: F.col(f.name).cast("timestamp") for f in df.schema.fields
           if isinstance(f.dataType, T.TimestampNTZType)}
    return df.withColumns(ntz) if ntz else df


def require_columns(df: DataFrame, columns, what: str = "input") -> DataFrame:
    """Raise ``ValueError`` naming the missing columns; return ``df``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
    return df


def unknown_columns(df: DataFrame, known) -> list[str]:
    """Columns of ``df`` outside ``known``; they are reported, never dropped."""
    known = set(known)
    extra = [c for c in df.columns if c not in known]
    if extra:
        log.warning("columns outside the known layout kept as they are: %s", ", ".join(extra))
    return extra


def with_columns_if_missing(df: DataFrame, types: dict) -> DataFrame:
    """Add absent columns as typed NULLs so differing layouts union by name."""
    missing = {c: F.lit(None).cast(t) for c, t in types.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union-all by column name; absent columns become NULL, duplicates stay."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
