"""Download runs of paged catalogs, found by following the pages' links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acceltide.session import materialize

PAGE = ["cloud", "page"]


def catalog_pages(pages: DataFrame, cloud: str, id_col: str, next_col: str, list_col: str) -> DataFrame:
    """Pages of one provider in the layout that ``run_audit`` takes. Empty
    links, which end a run, become NULL."""
    return pages.select(F.lit(cloud).alias("cloud"), F.col(id_col).alias("page"), F.nullif(F.col(next_col), F.lit("")).alias("next"),
                        F.size(list_col).cast("long").alias("entries"), "fetched_at")


def run_labels(links: DataFrame) -> DataFrame:
    """A ``label`` for each page that pages have in common exactly if links
    connect them. ``links`` has ``cloud``, ``page`` and ``to``, the landed page that
    follows or NULL.

    Each round doubles how far pages look ahead, so the number of rounds grows with
    the logarithm of the longest run. Pages that see their run's last page are
    done and labelled with it. Only circles keep the others from that: once a round
    finishes no page and all look further than there are pages left, each circle has
    been seen whole, and its least page is the label.
    """
    done = links.where("to is null").select(*PAGE, F.col("page").alias("label"))
    open_ = materialize(links.where("to is not null").select(*PAGE, "to", F.col("page").alias("least")))
    ahead, left = 1, open_.count()
    while left:
        there = done.select("cloud", F.col("page").alias("to"), "label").unionByName(
            open_.select("cloud", F.col("page").alias("to"), F.col("to").alias("further"), F.col("least").alias("least_there")),
            allowMissingColumns=True)
        looked = materialize(open_.join(there, ["cloud", "to"]))
        done = done.unionByName(looked.where("label is not null").select(*PAGE, "label"))
        open_ = looked.where("label is null").select(*PAGE, F.col("further").alias("to"), F.least("least", "least_there").alias("least"))
        before, left, ahead = left, open_.count(), 2 * ahead
        if left == before and ahead >= left:
            seen = open_.select("cloud", F.col("page").alias("to"), F.col("least").alias("label"))
            return done.unionByName(open_.join(seen, ["cloud", "to"]).select(*PAGE, "label"))
    return done


def run_audit(pages: DataFrame) -> DataFrame:
    """One row per download run: its pages, entries and times, the linked pages that
    are missing, and whether it reached its last page.

    ``pages`` has one row per page: ``cloud``, ``page``, ``next``, ``entries`` and
    ``fetched_at``. Pages are one run when links between landed pages connect
    them, in either direction, circles and shared successors included."""
    pages = materialize(pages)
    landed = pages.select("cloud", F.col("page").alias("next"), F.col("page").alias("to"))
    linked = materialize(pages.join(landed, ["cloud", "next"], "left"))
    runs = linked.join(run_labels(linked), PAGE)
    missing = F.count_distinct(F.when(F.col("to").isNull(), F.col("next")))
    found = runs.groupBy("cloud", "label").agg(
        F.min("page").alias("run_id"), F.count("*").alias("pages"), F.sum("entries").alias("entries"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"),
        missing.alias("missing_pages"), F.max(F.col("next").isNull()).alias("ended"))
    return found.select("cloud", "run_id", "pages", "entries", "first_fetched_at", "last_fetched_at", "missing_pages",
                        (F.col("ended") & (F.col("missing_pages") == 0)).alias("complete"))
