"""Mix document sources to target weights.

Every source gets a word budget. Whole passes over the source come first; what
is left of the budget is filled by weighted sampling without replacement after
Efraimidis and Spirakis: a document with quality weight w draws the key
u ** (1 / w) from a uniform u, and documents are taken by falling key until
their running word count reaches the budget. The document at the edge gives
only its first words, so a source meets its budget to the word.

The running count needs no global sort. Keys fall into 1,024 equal bins, whose
word sums show in which bin the budget ends; that bin is split once more in
the same way, and only the rows of the last small bin are put in order. A
source with a third of all documents is spread like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acceltide.llm.columns import broadcast_if_small
from acceltide.session import materialize

BINS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1),
                   budget: float = 1.5, most_epochs: float = 2.0) -> DataFrame:
    """Word target of each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``. The
    sources in code point order, NULL last, carry ``weights`` in turn and share
    ``budget`` times all words by weight. No target exceeds ``most_epochs``
    times its source's size; the excess goes to the others by weight. With no
    words at all every target is 0.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    ranked = (sizes
              .withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
              .withColumn("most", F.col("source_size") * most_epochs)
              .withColumn("full_at", F.col("most") / F.col("weight"))
              .withColumn("total", budget * F.sum("source_size").over(everything)))
    # Words per unit of weight if exactly the sources before this one are full.
    level = (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    ranked = ranked.withColumn("level", F.when(F.col("full_at") >= level, level))
    water = F.min(F.struct("full_at", "level")).over(Window.partitionBy(F.col("level").isNull()))
    first = F.max(F.when(F.col("level").isNotNull(), water["level"])).over(everything)
    target = F.least(F.col("most"), F.coalesce(first * F.col("weight"), F.col("most")))
    return ranked.select("source", "source_size", target.alias("target"))


def _end_of_budget(rows: DataFrame, by: str) -> DataFrame:
    """Per source, the bin of column ``by`` in which the words reach ``left``,
    and the words in the bins before it."""
    sums = rows.groupBy("source_key", by).agg(F.sum("size").alias("words"), F.first("left").alias("left"))
    running = F.sum("words").over(Window.partitionBy("source_key").orderBy(by))
    return (sums.withColumn("before", running - F.col("words"))
            .where((F.col("before") < F.col("left")) & (F.col("left") <= F.col("before") + F.col("words")))
            .select("source_key", F.col(by).alias(f"last_{by}"), F.col("before").alias(f"before_{by}")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", size_col: str = "size",
                source_col: str = "source", quality: Column | None = None,
                weights: Sequence[float] = (5, 2, 1), budget: float = 1.5,
                most_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """How many words the mix takes from each document.

    ``size_col`` holds each document's number of words (NULL: 0).
    ``quality`` is a positive weight per document (NULL: 1; zero or less: taken
    last). Returns one row per input row: the id, ``size`` in words,
    ``source_size``, ``target`` of its source, and ``taken`` words, repeats
    counted. The same input and seed give the same mix. Nothing is
    taken from a document without words; NULL is a source of its own; repeated rows
    each count; an empty table gives an empty result.
    """
    weight = F.coalesce(quality if quality is not None else F.lit(1.0), F.lit(1.0)).cast("double")
    size = F.coalesce(F.col(f"`{size_col}`"), F.lit(0)).cast("long")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), size), 11) + 0.5) / float(1 << 53)
    place = F.when(weight > 0, 1 - F.pow(uniform, 1 / weight)).otherwise(F.lit(1.0)) * BINS
    sized = materialize(docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(f"`{source_col}`")), F.lit("null")).alias("source_key"),
        size.alias("size"), F.least(place, F.lit(BINS - 1e-9)).alias("place")))
    per_source = sized.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
    goal = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0).cast("long")
    targets = (
        source_targets(per_source.select("source", "source_size"), weights, budget, most_epochs)
        .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))).drop("source")
        .withColumn("epochs", whole)
        .withColumn("left", goal - F.col("epochs") * F.col("source_size")))

    rows = (sized.join(broadcast_if_small(targets), "source_key", "left")
            .withColumn("bin", F.floor("place").cast("int"))
            .withColumn("part", F.floor((F.col("place") - F.floor("place")) * BINS).cast("int")))
    rows = rows.join(broadcast_if_small(_end_of_budget(rows, "bin")), "source_key", "left")
    edge = rows.where(F.col("bin") == F.col("last_bin")).withColumn("left", F.col("left") - F.col("before_bin"))
    rows = rows.join(broadcast_if_small(_end_of_budget(edge, "part")), "source_key", "left")

    at_edge = F.coalesce((F.col("bin") == F.col("last_bin")) & (F.col("part") == F.col("last_part")), F.lit(False))
    inside = (F.col("bin") < F.col("last_bin")) | (
        (F.col("bin") == F.col("last_bin")) & (F.col("part") < F.col("last_part")))
    running = F.sum("size").over(Window.partitionBy("source_key").orderBy("place", "id", "size")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    left = F.col("left") - F.col("before_bin") - F.col("before_part") - (running - F.col("size"))
    some = rows.where(at_edge).withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), left)))
    rest = rows.where(~at_edge).withColumn("extra", F.when(inside, F.col("size")).otherwise(0))
    taken = F.col("epochs") * F.col("size") + F.col("extra")
    return some.unionByName(rest).select(
        F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken"))


def repeat_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the
    columns of ``docs``. A document that is taken in part is kept whole when
    the larger part of it was asked for, else left out. Rows that repeat an id
    are all taken equally often; rows without an id are dropped."""
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    times = (mixed.groupBy(F.col(id_col).alias("_mixed_id")).agg(F.max(copies).alias("_copies"))
             .where("_copies > 0"))
    names = [F.col(f"`{c}`") for c in docs.columns]
    return (docs.join(broadcast_if_small(times), docs[id_col] == F.col("_mixed_id"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*names))
