"""Fingerprints of documents from the words that follow common ones.

Common words are spread over the running text of a document and rare in its
menus, tables and adverts. Each run of them is an anchor: the next content words
form a chain, and the set of all chains is the document's signature. An edit
changes only the chains around it. Sets are compared by their Jaccard likeness;
pairs whose sizes rule out a likeness worth telling are not intersected at all.

Everything here is made of built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common words of English, German, French and Spanish.
ANCHORS = """a an and are as at be by for from in is it of on or that the to was with
das dem den der des die ein eine im ist mit nicht sich und von zu
dans de du en est et la le les pour que qui un une
con del el es las los no para por se y""".split()


def with_chains(docs: DataFrame, text_col: str, out_col: str, anchors: list[str] | None = None,
                length: int = 3) -> DataFrame:
    """``docs`` with a column of the text's chains: their hashes, sorted and without repeats.

    Words are runs of letters, marks and digits, in lower case. A chain holds the next
    ``length`` content words after an anchor, fewer at the end of the text.
    The text's first and last words form a chain each, so any text with a word
    has one. NULL and texts without words give an empty array.
    """
    common = "|".join(ANCHORS if anchors is None else anchors)
    word = "[^ #]++"
    chain = f"#(?=({word}(?: #?{word}){{0,{length - 1}}}+))"
    words, first, last = F.col("_words"), F.substring_index("_words", " ", length), F.substring_index("_words", " ", -length)
    # '#' in front of a content word says that an anchor came before it.
    marked = F.regexp_replace(F.concat(F.lit(" "), words, F.lit(" ")), f"(?: (?:{common})(?= ))++ ", " #")
    found = F.concat(F.array(first, last), F.regexp_extract_all(marked, F.lit(chain), F.lit(1)))
    hashes = F.transform(F.split("_lines", "\n"), lambda line: F.hash(line))
    return (docs.withColumn("_words", F.trim(F.regexp_replace(F.lower(text_col), r"[^\p{L}\p{M}\p{N}]++", " ")))
            .withColumn("_lines", F.when(F.length(words) > 0, F.translate(F.array_join(found, "\n"), "#", "")))
            .withColumn(out_col, F.when(F.col("_lines").isNull(), F.array().cast("array<int>"))
                        .otherwise(F.sort_array(F.array_distinct(hashes))))
            .drop("_words", "_lines"))


def fingerprint(signature: Column) -> Column:
    """A signature as text: its hashes in rising order, with a space between them."""
    return F.array_join(signature.cast("array<string>"), " ")


def length_class(signature: Column, least: float) -> Column:
    """Partition of signatures by size. Two that are ``least`` alike or more
    are in the same class or in neighbouring ones."""
    return F.floor(F.log(F.greatest(F.size(signature), F.lit(1)).cast("double")) / F.log(F.lit(1 / least))).cast("int")


def likeness(a: Column, b: Column, least: float = 0.01) -> Column:
    """Jaccard likeness of two signatures, from 0 to 1; two empty ones are
    alike. Pairs that can't reach ``least`` by their sizes get 0 unread."""
    apart = F.abs(length_class(a, least) - length_class(b, least)) > 1
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when(apart | (small < least * large), 0.0)
            .otherwise(both / (small + large - both)))


def fingerprint_versions(docs: DataFrame, versions: list[str], id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text and see how alike other texts of its row are.

    ``versions`` names columns that hold an edited text, a follower or any
    other text to compare with. Returns for each row the id, ``n_chars``,
    ``fingerprint``, and for each version ``<version>_sha256``,
    ``<version>_fingerprint`` and ``near_<version>``, its likeness to the text.
    NULL counts as an empty text; texts without words are alike; a repeated row
    is fingerprinted again; an empty table gives an empty result.
    """
    def whole(column: str) -> Column:
        return F.coalesce(F.col(f"`{column}`"), F.lit(""))

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), whole(text_col).alias("text"),
                       *[whole(v).alias(f"text_{i}") for i, v in enumerate(versions)])
    rows = with_chains(rows, "text", "signature")
    for i in range(len(versions)):
        rows = with_chains(rows, f"text_{i}", f"signature_{i}")
    found = [F.col("id").alias(id_col), F.length("text").cast("long").alias("n_chars"),
             fingerprint(F.col("signature")).alias("fingerprint")]
    for i, version in enumerate(versions):
        other = F.col(f"signature_{i}")
        found += [F.sha2(f"text_{i}", 256).alias(f"{version}_sha256"), fingerprint(other).alias(f"{version}_fingerprint"),
                  likeness(F.col("signature"), other).alias(f"near_{version}")]
    return rows.select(*found)
