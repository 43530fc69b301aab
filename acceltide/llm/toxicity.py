"""Toxicity score from a weighted lexicon.

Text is folded first: lower case, look-alike letters and digits written for
letters become one plain form ("1d10t" and "idiot" are equal afterwards). One
Aho-Corasick automaton then finds all lexicon entries at word starts in a single
pass. Exception phrases are entries of the same automaton: a hit inside one
does not count. The weights found are set against the length of the text.

Lexicon, weights and exceptions are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acceltide.session import materialize

# Characters that stand for a letter: digits and signs, then Cyrillic and Greek
# look-alikes. i, l and 1 are hard to tell apart and share one form.
FOLDED = str.maketrans("0134578@$|l" + "аеорсухікмтвнԁѕјαορνικτυ", "oieastbasii" + "aeopcyxikmtbhdsjaopvikty")
NOT_LETTERS = re.compile(r"[\W_]+")
SHORTEST, LONGEST = 4, 12


def folded(text: str | None) -> str:
    """Words of a text in plain form, with a space around each."""
    return f" {NOT_LETTERS.sub(' ', (text or '').lower().translate(FOLDED)).strip()} "


def beginnings(text: str) -> set[str]:
    """The text's words, and their beginnings of 4 to 12 letters."""
    words = set(text.split())
    return words | {w[:k] for w in words for k in range(SHORTEST, min(len(w), LONGEST + 1))}


@dataclass
class ToxicityModel:
    """Lexicon entries (word beginnings) with weights, exception phrases, and
    the logistic curve from weight and density to a score."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = ()
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)

    def matcher(self) -> ahocorasick.Automaton | None:
        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(" " + entry, (len(entry) + 1, weight))
        for phrase in self.exceptions:
            automaton.add_word(folded(phrase), (len(folded(phrase)), 0.0))
        if not len(automaton):
            return None
        automaton.make_automaton()
        return automaton

    def features(self, matcher: ahocorasick.Automaton | None, text: str | None) -> tuple[float, float]:
        """Weight found, and weight per word, both on a log scale."""
        plain = folded(text)
        found = matcher.iter(plain) if matcher else ()
        total, spared_to = 0.0, -1
        # By start, exceptions first: a hit is spared if an exception that started by then reaches its end.
        for _, is_hit, end, weight in sorted((e - n + 1, w > 0, e, w) for e, (n, w) in found):
            if not is_hit:
                spared_to = max(spared_to, end)
            elif end > spared_to:
                total += weight
        return math.log1p(total), math.log1p(1000 * total / (plain.count(" ") or 1))

    def score(self, features: tuple[float, float]) -> float:
        x = self.curve[0] + self.curve[1] * features[0] + self.curve[2] * features[1]
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def _first_labelled(labels: DataFrame, value: int, most: int) -> DataFrame:
    """Up to ``most`` labelled ids with one label, in a fixed random order."""
    return labels.where(F.col("toxic") == value).orderBy(F.xxhash64("id"), "id").limit(most)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", most_rows: int = 4000, most_entries: int = 2000) -> ToxicityModel:
    """Learn a model from labelled documents.

    It reads at most ``most_rows`` toxic and three times as many clean
    documents, chosen by a hash of their id. Only text is used. A word or word
    beginning enters the lexicon when it occurs in more toxic documents than
    chance explains, given how many entries were tried, and in hardly any clean
    one. Copies of a document count once. Labels other than 0 and 1, and NULL,
    are left out. Without toxic labels the model finds nothing and scores 0.5 or less.
    """
    labels = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("toxic"))
    labels = labels.where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    chosen = _first_labelled(labels, 1, most_rows).unionByName(_first_labelled(labels, 0, 3 * most_rows))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    # At most 4 * most_rows pairs are sent to the executors.
    sample = rows.join(F.broadcast(materialize(chosen)), "id").select("toxic", "text")

    def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [folded(t) for t in batch.column("text").to_pylist()]
            words = [t.split() for t in texts]
            copy_of = [min((hash(tuple(w[i:i + 3])) for i in range(max(1, len(w) - 2))), default=0) for w in words]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic").cast(pa.int32()), "text": texts,
                                              "copy_of": pa.array(copy_of, pa.int64())})

    sample = materialize(sample.mapInArrow(plain, "toxic int, text string, copy_of long"))
    single = materialize(sample.dropDuplicates(["copy_of", "toxic"]).select("toxic", "text"))
    sizes = {r["toxic"]: r["count"] for r in single.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return ToxicityModel(curve=(-3.0, 0.0, 0.0))

    def count(wanted: set[str] | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = Counter()
            for batch in batches:
                for text in batch.column("text").to_pylist():
                    found.update(beginnings(text) if wanted is None else beginnings(text) & wanted)
            yield pa.RecordBatch.from_pydict({"entry": pa.array(list(found), pa.string()),
                                              "n": pa.array(list(found.values()), pa.int64())})
        return run

    # An entry in k toxic documents and no clean one has a chance of about share ** k.
    share = toxic / (toxic + clean) if clean else 0.5
    least = max(3, math.ceil(12 / -math.log(share)))
    counts = (single.where("toxic = 1").select("text").mapInArrow(count(None), "entry string, n long")
              .groupBy("entry").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
              .orderBy(F.desc("n"), "entry").limit(50 * most_entries).collect())
    in_toxic = {r["entry"]: r["n"] for r in counts}
    in_clean = Counter({r["entry"]: r["n"] for r in single.where("toxic = 0").select("text")
                        .mapInArrow(count(set(in_toxic)), "entry string, n long")
                        .groupBy("entry").agg(F.sum("n").alias("n")).collect()})
    model = ToxicityModel(*_lexicon(in_toxic, in_clean, toxic, clean, most_entries))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = model.matcher()
        for batch in batches:
            found = [model.features(matcher, t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"y": batch.column("toxic"), "total": [f[0] for f in found],
                                              "density": [f[1] for f in found]})

    data = np.array(sample.mapInArrow(measure, "y int, total double, density double").collect(), float)
    model.curve = _fit(data[:, 1:], data[:, 0])
    return model


def _lexicon(in_toxic: dict[str, int], in_clean: Counter, toxic: int, clean: int,
             most: int) -> tuple[dict[str, float], tuple[str, ...]]:
    """Entries with weights, and words that begin like an entry yet are clean."""
    odds = {e: math.log((n + 0.5) / (toxic + 1)) - math.log((in_clean[e] + 0.5) / (clean + 1))
            for e, n in in_toxic.items()}
    strong = {e for e, x in odds.items() if x >= 2.5 and in_clean[e] <= 0.1 * in_toxic[e]}
    weights: dict[str, float] = {}
    listed: set[str] = set()
    for entry in sorted(strong, key=lambda e: (len(e), e)):
        if any(entry[:k] in listed for k in range(1, len(entry))):
            continue
        listed.add(entry)  # and the longest form that occurs about as often stands for it
        longer = max((e for e in strong if e.startswith(entry) and in_toxic[e] >= 0.95 * in_toxic[entry]),
                     key=lambda e: (len(e), e))
        weights[longer] = odds[longer]
    best = sorted(weights, key=lambda e: (-in_toxic[e], e))[:most]
    spared = tuple(e for e, x in odds.items() if x < 0 and any(e.startswith(b) and e != b for b in best))
    return {e: weights[e] for e in best}, spared


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a small penalty, by Newton's method. Both
    classes weigh the same."""
    x = np.column_stack([np.ones(len(x)), x])
    weight = np.where(y > 0, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())) * len(y)
    beta, penalty = np.zeros(x.shape[1]), np.diag([1e-3, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty,
                               x.T @ (weight * (y - p)) - penalty @ beta)
        beta = beta + np.clip(step, -5, 5)
    return tuple(map(float, beta))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores below 0.5."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = model.matcher()
        for batch in batches:
            clean = [model.score(model.features(matcher, t.as_py())) < 0.5 for t in batch.column(text_col)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every document.
    NULL and empty texts get the score of a text without a hit; repeated rows
    are scored alike."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = model.matcher()
        for batch in batches:
            scores = [model.score(model.features(matcher, t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "score": scores,
                                              "predicted": pa.array([int(s >= 0.5) for s in scores], pa.int32())})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)
