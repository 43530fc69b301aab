"""Steps on single texts: exception phrases, and cutting texts for the tokenizer."""

from __future__ import annotations

import math
import random
from array import array

from pyspark.sql import functions as F

from acceltide.llm.neighbours import nearest_vectors
from acceltide.llm.pieces import PieceEncoder
from acceltide.llm.queries import tokenizer_path
from acceltide.llm.toxicity import ToxicityModel


def test_only_hits_inside_an_exception_are_spared():
    model = ToxicityModel(weights={"grim": 2.0, "toad": 3.0}, exceptions=("grimsby", "grim toad"))
    matcher = model.matcher()
    for text, total in [("grim", 2), ("Grimsby", 0), ("grim toad", 0), ("grim grim toad toad", 5), ("", 0), (None, 0)]:
        assert model.features(matcher, text)[0] == math.log1p(total)


def test_cut_texts_give_the_ids_of_whole_texts():
    encoder = PieceEncoder(tokenizer_path())
    parts = [" ", " ", "a", "bc", "'s", "!", "\n", "\t", "é", "9", "\x1c", "ab ", "　"]
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 9)))
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == array("I", ids).tobytes()


def test_texts_encoded_together_give_the_ids_of_each():
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdé.!\n", k=draw.randint(0, 12))) for _ in range(4000)]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 200))) for _ in range(300)] + [None, "", "one <|endoftext|> two", "x" * 200]
    for most_kept in (600_000, 500):
        encoder = PieceEncoder(tokenizer_path(), most_kept)
        whole = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
        for _ in range(2):
            assert list(encoder.encode_all(texts)) == [array("I", e.ids).tobytes() for e in whole]


def test_multiples_of_one_vector_tie_and_go_to_the_smallest_ids(spark):
    base = [0.3, -0.7, 0.11, 0.9]
    rows = [(i, [x * 2.0 ** (i % 7) for x in base]) for i in range(60)] + [(100 + i, [1.0, float(i), 0.5, -0.2]) for i in range(40)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 30).collect()
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"])] == [0, 1, 2, 3, 4]
    assert len({r["score"] for r in found}) == 1 and abs(found[0]["score"] - 1) < 1e-12
