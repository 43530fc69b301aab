"""Chains after common words against a plain loop over words."""

import hashlib

import regex
from pyspark.sql import functions as F

from acceltide.llm.spot_signatures import ANCHORS, fingerprint_versions, length_class, likeness

TEXTS = ["The house by the lake is old, and the garden of the house was lost in the snow.",
         "The house by the lake is old, and the barn was sold to a man from the north of the town.",
         "Menu | Home | About", "the", "of the", "Der Hund und die Katze sind im Haus.", "", None, "!!! ...", "# the #1 # fox",
         "the " * 3000, "a word " * 3000, "élan vital de la école"]


def chains(text, length=3):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    content = [(i, w) for i, w in enumerate(words) if w not in ANCHORS]
    found = {" ".join(words[:length]), " ".join(words[-length:])} if words else set()
    for k, (i, _) in enumerate(content):
        if i and words[i - 1] in ANCHORS:
            found.add(" ".join(w for _, w in content[k:k + length]))
    return found


def test_equals_plain_jaccard(spark):
    rows = [(i, a, b, "x") for i, (a, b) in enumerate((a, b) for a in TEXTS for b in TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, later string, signature string")
    prints = {}
    for row in fingerprint_versions(docs, ["later"]).collect():
        _, a, b, _ = rows[row["doc_id"]]
        x, y = chains(a), chains(b)
        assert abs(row["near_later"] - (len(x & y) / len(x | y) if x | y else 1)) < 1e-12, (a, b)
        assert row["n_chars"] == len(a or "")
        assert row["later_sha256"] == hashlib.sha256((b or "").encode()).hexdigest()
        assert (row["fingerprint"] == row["later_fingerprint"]) == (x == y)
        assert prints.setdefault(a, row["fingerprint"]) == row["fingerprint"]


def test_sets_of_distant_sizes_are_not_compared(spark):
    sets = spark.range(1, 60).select(F.sequence(F.lit(1), F.col("id").cast("int")).alias("a"))
    pairs = sets.join(sets.withColumnRenamed("a", "b"))
    a, b = F.col("a"), F.col("b")
    for row in pairs.select(F.size("a"), F.size("b"), likeness(a, b, 0.5), length_class(a, 0.5) - length_class(b, 0.5)).collect():
        small, large = sorted(row[:2])
        assert row[2] == (small / large if small * 2 >= large else 0)
        assert small * 2 < large or abs(row[3]) <= 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, later string")
    assert fingerprint_versions(docs, ["later"]).count() == 0
