"""Daily price files as text, read by what their header lines say.

Collectors changed their layout over time, so price files differ in which columns they
have and in what order. Files with the same header line are read together with
that line's columns; the results are then united by name.
"""

from __future__ import annotations

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acceltide.sources.ondemand import LANDED_ONDEMAND_SCHEMA, OBSERVATION_COLUMNS, read_ondemand
from acceltide.sources.spot import LANDED_SPOT_SCHEMA, read_spot
from acceltide.sources.tables import union_sources, unknown_columns, with_columns_if_missing

log = logging.getLogger(__name__)

# No row is without this column, so a file that lacks it holds no prices.
ALWAYS_PRESENT = "timestamp_utc"
# Quotes inside a cell are doubled, cells may hold line breaks, and white space is data.
CSV_FORMAT = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A file that can't be opened or unpacked must not end the load of the others.
TOLERANT = {"recursiveFileLookup": "true", "ignoreCorruptFiles": "true", "ignoreMissingFiles": "true"}


@dataclass
class PriceFiles:
    """What a set of price files holds.

    ``rows`` has every column that any file has; ``skipped`` names the files
    that are empty, can't be read or hold no prices; ``unknown`` names columns
    outside the known layouts.
    """

    rows: DataFrame
    skipped: list[str]
    unknown: list[str]


def header_names(line: str) -> list[str]:
    """Column names of a header line. A repeated name gets a number, so that
    the first column keeps it."""
    names: list[str] = []
    for position, name in enumerate(next(csv.reader([line.lstrip("﻿")]))):
        name = name.strip() or f"column_{position + 1}"
        names.append(name if name not in names else f"{name}_{position + 1}")
    return names


def plain_path(uri: str) -> str:
    """A file's path from its URI, of which Spark writes local ones in two ways."""
    return re.sub(r"^file:/+", "file:/", unquote(uri))


def files_by_header(spark: SparkSession, paths: list[str]) -> tuple[dict[str, list[str]], list[str]]:
    """Files below ``paths`` by their header line, and those without one that
    names price columns."""
    text = spark.read.options(**TOLERANT).text(paths)
    lines = text.where((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
    place = F.monotonically_increasing_id()
    first = lines.select(F.col("_metadata.file_path").alias("file"), F.struct(place, "value").alias("line"))
    headers = {plain_path(row["file"]): row["line"]["value"] for row in first.groupBy("file").agg(F.min("line").alias("line")).collect()}
    usable, skipped = defaultdict(list), []
    for file in sorted(map(plain_path, text.inputFiles())):
        header = headers.get(file)
        if header is not None and ALWAYS_PRESENT in header_names(header):
            usable[header].append(file)
        else:
            skipped.append(file)
    return usable, skipped


def read_files(spark: SparkSession, header: str, files: list[str], types: dict[str, T.DataType]) -> DataFrame:
    """Rows of files that share a header line. Empty cells are NULL; columns
    outside ``types`` stay text. Without a ``source_file`` column, the file's own path
    takes its place."""
    names = header_names(header)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    literal = [re.sub(r"([*?\[\]{}\\])", r"\\\1", f) for f in files]
    df = spark.read.schema(schema).options(**CSV_FORMAT, **TOLERANT).csv(literal)
    cells = {n: F.nullif(F.col(f"`{n}`"), F.lit("")) for n in names}
    columns = [c.try_cast(types.get(n, T.StringType())).alias(n) for n, c in cells.items()]
    path = F.col("_metadata.file_path")
    return df.select(*columns) if "source_file" in names else df.select(path.alias("source_file"), *columns)


def read_price_files(spark: SparkSession, paths: str | Iterable[str], layout: T.StructType) -> PriceFiles:
    """All price files below ``paths``, matched to ``layout`` by column name.

    One row per data row, repeated rows kept; a column that a file lacks is NULL
    there. Files that are empty, unreadable or without price columns add nothing and
    are named in the result, as are columns that ``layout`` doesn't know.
    """
    groups, skipped = files_by_header(spark, [paths] if isinstance(paths, str) else list(paths))
    if skipped:
        log.warning("%d price files skipped: %s", len(skipped), ", ".join(skipped[:20]))
    if not groups:
        return PriceFiles(spark.createDataFrame([], layout), skipped, [])
    types = {f.name: f.dataType for f in layout.fields}
    rows = union_sources(*[read_files(spark, header, files, types) for header, files in sorted(groups.items())])
    return PriceFiles(rows, skipped, unknown_columns(rows, types))


def price_observations(ondemand: DataFrame, spot: DataFrame) -> DataFrame:
    """On-demand and spot rows in one layout, told apart by ``pricing_type``."""
    kept = [c for c in OBSERVATION_COLUMNS if c != "source_file"]
    fixed = read_ondemand(ondemand).select("source_file", F.lit("ondemand").alias("pricing_type"), *kept)
    moving = read_spot(with_columns_if_missing(spot, {f.name: f.dataType for f in LANDED_SPOT_SCHEMA})).withColumnsRenamed(
        {"instance_type": "sku", "price_per_accel_hour_spot": "price_per_accel_hour"})
    return fixed.unionByName(moving.select(*fixed.columns))


def load_price_files(spark: SparkSession, ondemand_paths: str | Iterable[str],
                     spot_paths: str | Iterable[str]) -> tuple[DataFrame, list[str]]:
    """One observation table from the on-demand and spot price files below two
    sets of paths, and the names of the files that were skipped.

    It raises ``ValueError`` when there are usable on-demand files but none has
    a required column or its legacy counterpart."""
    ondemand = read_price_files(spark, ondemand_paths, LANDED_ONDEMAND_SCHEMA)
    spot = read_price_files(spark, spot_paths, LANDED_SPOT_SCHEMA)
    return price_observations(ondemand.rows, spot.rows), ondemand.skipped + spot.skipped
