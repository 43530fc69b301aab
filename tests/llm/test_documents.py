"""Token files, edits, near duplicates, leaks, toxicity, mixing, search and pages on small inputs."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acceltide.llm.components import connected_components
from acceltide.llm.decontaminate import benchmark_overlap
from acceltide.llm.edit_counts import count_after_edits, token_trees
from acceltide.llm.main_text import extract_main_text, main_text, train_content_model
from acceltide.llm.mixing import mix_sources, repeat_documents
from acceltide.llm.near_duplicates import near_duplicates
from acceltide.llm.neighbours import TASK, Curves, deal_out, hilbert_keys, nearest_vectors
from acceltide.llm.token_files import RisingList, TokenFile, read_token_files, write_token_files
from acceltide.llm.toxicity import drop_toxic, folded, learn_toxicity, score_toxicity
from corpus_pipeline import remove_near_duplicates

ODD_TEXTS = [(3, "one  two\n three<|endoftext|>"), (1, None), (2, ""), (2, "again"), (None, "no id"), (9, "word " * 30000),
             (-5, "été 12 's x"), (4, " lead and trail ")]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 9, 70000], sorted(random.Random(1).choices(range(10**9), k=3000))])
def test_rising_list_round_trip(values):
    packed = RisingList.from_bytes(RisingList.pack(np.array(values, np.int64)).to_bytes())
    assert packed.select(0, len(values)).tolist() == values
    assert [packed.select(i, i + 1)[0] for i in range(len(values))] == values
    for first in range(0, len(values), 97):
        assert packed.select(first, min(first + 300, len(values))).tolist() == values[first:first + 300]


def test_token_files_round_trip(spark, documents, scratch, tokenizer_path):
    files = write_token_files(documents(*ODD_TEXTS), scratch, tokenizer_path, 2)
    out = read_token_files(spark, scratch, files, with_ids=True).orderBy("start").collect()
    tokenizer, start, texts = Tokenizer.from_file(tokenizer_path), 0, {}
    assert [r["doc_id"] for r in out] == [None, -5, 1, 2, 2, 3, 4, 9]
    for doc, text in ODD_TEXTS:
        texts.setdefault(doc, []).append(tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
    for row in out:
        assert row["ids"] in texts[row["doc_id"]]
        assert (row["start"], row["n_tokens"]) == (start, len(row["ids"]))
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        start += row["n_tokens"]


def test_a_document_is_found_without_reading_the_file(spark, documents, scratch, tokenizer_path):
    from pyarrow import fs
    name = write_token_files(documents((1, "a b"), (2, "c")).coalesce(1), scratch, tokenizer_path, 2).first()["file"]
    shard = TokenFile(fs.LocalFileSystem(), f"{scratch}/{name}")
    assert shard.document(0)[-1] == 2 and shard.doc_ids()[0] == 1


def test_edits_equal_a_new_count(spark, documents, tokenizer_path):
    rng = random.Random(3)
    texts = {i: "".join(rng.choice(["a ", " the", "\n", "é", "  ", "word ", "12"]) for _ in range(n)) for i, n in
             enumerate([0, 1, 40, 900, 3000])}
    edits, after = [], dict(texts)
    for i in texts:
        for step in range(8):
            a = rng.randrange(len(after[i]) + 3)
            b, new = a + rng.choice([0, 1, 30, 700]), rng.choice([None, " ", "new words", "\n\n"])
            after[i] = after[i][:a] + (new or "") + after[i][max(a, b):]
            edits.append((i, step, a, b, new))
    edits = spark.createDataFrame([*edits, (99, 0, 0, 1, "x")], "doc_id long, step int, start int, end int, replacement string")
    out = count_after_edits(token_trees(documents(*texts.items(), (7, None)), tokenizer_path), edits, tokenizer_path)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    count = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in after.items()} | {7: 0}
    assert {r["doc_id"]: r["tokens_after"] for r in out.collect()} == count


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 200), (200, 150), (5, 5)]
    out = connected_components(spark.createDataFrame(random.Random(1).sample(links, len(links)), "a long, b long"))
    assert {r["node"]: r["component"] for r in out.collect()} == {i: 0 for i in range(61)} | {100: 100, 150: 100, 200: 100}


def test_near_duplicates_equal_all_pairs(documents):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(500)}" for _ in range(n)] for n in (120, 40, 300)]
    rows = []
    for i in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(9)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(200, "one"), (201, "ONE"), (202, "two words"), (203, ""), (204, None), (None, "one"), (205, "one"), (205, "one")]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())

    sets, group = {i: shingles(t) for i, t in rows if i is not None}, {}
    for i in sorted(sets):
        group[i] = i
        for j in [j for j in group if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]:
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    out = near_duplicates(documents(*rows), shingle=3, percent=85, bands=40).collect()
    assert len(out) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in out} == group | {None: None}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in out)


def test_leaks_are_found_in_another_order(spark, documents):
    rng = random.Random(6)
    words = [f"q{i}" for i in range(40)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, "too short"), (3, None), (4, "")], "item_id long, text string")
    noise = " ".join(f"n{rng.randrange(900)}" for _ in range(300))
    moved = " ".join([*words[20:], "between", *words[:20]]).upper().replace(" ", ", ")
    rows = [(1, f"{noise} {moved} {noise}"), (2, noise), (3, " ".join(words[:12])), (4, None), (5, "too short")]
    out = benchmark_overlap(documents(*rows), items).collect()
    assert [(r["doc_id"], r["item_id"], r["covered_words"], r["tiles"]) for r in out] == [(1, 1, 40, 2)]


def test_toxicity_is_learned_and_sees_through_disguise(spark, documents):
    rng = random.Random(7)
    plain = [f"{a}{b}" for a in ("lor", "ips", "dol", "sit", "am", "con") for b in ("em", "um", "or", "is", "et", "ec")]
    rows, labels = [], []
    for i in range(300):  # made-up words, of which "grobnik" and "fumpel" stand for insults
        words = rng.choices(plain, k=rng.randrange(20, 80))
        if toxic := i % 3 == 0:
            words[5:5] = [rng.choice(["grobnik", "fumpel"]) + rng.choice(["", "s", "ing"])] * 2
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = documents(*rows, (900, None), (901, ""), (902, "ipsum GR0BN1K dolor grobnlk"), (903, " ".join(plain)))
    labels = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels.where("doc_id % 5 > 0 or doc_id is null"))
    out = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs, model).collect()}
    assert all(out[i] == int(i % 3 == 0) for i in range(300))
    assert (out[900], out[901], out[902], out[903]) == (0, 0, 1, 0)
    assert drop_toxic(docs, model).count() == 203 and drop_toxic(docs, model).columns == docs.columns
    assert folded("1D10T") == folded("idiot")
    none = learn_toxicity(docs, labels.limit(0))
    assert score_toxicity(docs, none).where("predicted = 1").count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "b", "c", "c", "c", None]), rng.randrange(300)) for i in range(900)] + [(901, "z", 0), (902, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    out = mix_sources(docs).collect()
    assert sorted(map(str, out)) == sorted(map(str, mix_sources(docs).collect()))
    source, size, taken, target = {r[0]: r[1] for r in rows}, {}, {}, {}
    for r in out:
        s = source[r["doc_id"]]
        size[s], taken[s] = size.get(s, 0) + r["size"], taken.get(s, 0) + r["taken"]
        target[s] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 0.5 and target[s] <= 2 * size[s] for s in size)
    free = {s: t / w for (s, t), w in zip(sorted(target.items(), key=lambda x: (x[0] is None, x[0])), (5, 2, 1, 5, 2), strict=True)
            if t < 2 * size[s]}
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert repeat_documents(docs, mix_sources(docs)).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0


def test_hilbert_curve_moves_one_step_at_a_time():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    ordered = grid[np.argsort(hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(20, 16))
    points = np.vstack([centres[rng.integers(0, 20, 1500)] + 0.3 * rng.normal(size=(1500, 16)), np.ones((400, 16))])
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5010, [0.0] * 16), (5020, [float("nan")] * 16), (5030, [None] * 16), (5040, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    hits = 0
    for q in range(0, len(points), 10):
        close = np.round(unit @ unit[q], 12)
        want = [int(i) for i in np.lexsort((np.arange(len(points)), -close)) if i != q][:5]
        hits += len(set(want) & set(got[q]))
        assert q < 1500 or got[q] == want
    assert set(got) == set(range(0, len(points), 10)) and hits >= 0.9 * 5 * len(got)
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_one_row_stays_of_repeated_and_near_equal_documents(spark, documents):
    text = " ".join(f"word{i}" for i in range(60))
    docs = documents((1, text), (1, text), (2, text + " more"), (3, "alone"), (3, "alone"), (3, "other"), (4, None), (4, None),
                     (5, "once"), (None, "x"), (None, "x"))
    out = remove_near_duplicates(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(i, t, "a", "x", "y") for i, t in (
        (1, text), (3, "alone"), (3, "other"), (4, None), (5, "once"), (None, "x"), (None, "x"))], key=str)


def test_neighbours_in_a_crowd_that_shares_a_key(spark):
    rng = np.random.default_rng(3)
    points = np.vstack([rng.normal(size=(600, 8)), np.ones((600, 8)) + 1e-5 * rng.normal(size=(600, 8))])
    points /= np.linalg.norm(points, axis=1)[:, None]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, v array<double>")
    plan = Curves(points, 2, 12, 0.98, 5)
    assert max(np.bincount(plan.range_of(points, 0))) >= 600
    tasks = deal_out(table, table.where("id % 50 = 0"), plan, 100, 1).where("not asks").groupBy(*TASK).count()
    assert tasks.agg(F.max("count")).first()[0] <= 150 and tasks.agg(F.sum("count")).first()[0] == 2 * len(points)

    found = nearest_vectors(table, F.col("id") % 50 == 0, "id", "v", rows_per_range=50, queries_per_task=10).collect()
    got = {(r["query_id"], r["rank"]): r["id"] for r in found}
    for q in range(600, 1200, 50):
        close = points @ points[q]
        close[q] = -2
        assert {got[q, k] for k in range(1, 6)} <= set(np.flatnonzero(close >= np.sort(close)[-5] - 1e-14).tolist())


TOLD = "Rain fell on the valley for nine days, and the river rose above the lower road before the cattle were moved."
SAID = "<p>I remember the flood of my childhood well; my uncle lost his barn and never built it up again.</p>"
STORY = f"<h1>Flood</h1><p>{TOLD}</p><p>{TOLD}</p>"


@pytest.mark.parametrize("html", [
    f"<article>{STORY}<section class='reader-comments'>{f'<div class=comment>{SAID * 3}</div>' * 15}</section></article>",
    f"<div id=page><main>{STORY}<div id=comments-area><ul>{f'<li><article class=comment>{SAID}</article></li>' * 5}</ul></div></main></div>",
    f"<div class=entry>{STORY}<table class=comments>{f'<tr><td>Bo</td><td>{SAID}</td></tr>' * 6}</table></div>",
    f"<form method=post><input><div class=menu><a href=/>Home</a></div><article>{STORY}<form class=search><label>Find</label><p>Search"
    " here</p></form></article><select><option>x</select><button>Go</button></form>",
    f"<form id=whole><div class=wrap><div class=text>{STORY}<div class=comments>{SAID * 8}</div></div></div></form>",
])
def test_page_text_without_nested_comments_and_inside_a_form(html):
    """Made-up pages with layouts that the model is not trained on."""
    assert main_text(f"<body>{html}</body>", train_content_model()) == f"Flood {TOLD} {TOLD}"


def test_any_page_can_be_read(spark, data_root):
    """Given pages with cuts and stray markup at random places."""
    pages = [r["html"] for r in spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").select("html").collect() if r["html"]]
    pick, model = random.Random(8), train_content_model()
    stray = ["<![", "<![foo[", "<![if !IE]>", "<!", "<!--", "<", "</", "&#", "&#x110000;", "<!DOCTYPE [", "]]>", "<a b='", "<?", "\x00", "</p></p>"]
    for _ in range(3000):
        html = pick.choice(pages)
        a, b = sorted(pick.randrange(len(html) + 1) for _ in range(2))
        html = pick.choice([html[:a], html[a:], html[:a] + html[b:], html[:a] + pick.choice(stray) + html[a:]])
        assert isinstance(main_text(html, model), str)
    assert "the end" in main_text(f"<body><article><p>{STORY}</p><![foo[ x ]]><p>the end</p></article></body>", model)


def test_page_text_keeps_long_articles_whole():
    parts = f"<section><h3>Part</h3><ol><li><p>{TOLD}</p></li></ol><table><tr><td>{TOLD}</td></tr></table></section>" * 12
    text = main_text(f"<body><article>{STORY}{parts}</article><div class=comments>{SAID}</div></body>", train_content_model())
    assert text == f"Flood {TOLD} {TOLD}" + f" Part {TOLD} {TOLD}" * 12


def test_page_text_keeps_the_article_only(spark):
    model = train_content_model()
    html = ('<body><nav><a href="/">Home</a></nav><div class="ad">Buy now</div><article><h1>A  &amp; B</h1><p>First<br>line'
            '<p>Second <b>bold</b>ly &eacute;<script>x("</p>")</script></article><section class="comments"><p>I agree with that'
            "</p></section><footer>&copy; me</footer>")
    assert main_text(html, model) == "A & B First line Second boldly é"
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", html[:150])],
                                  "page_id long, url string, html string")
    out = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert out[2] == out[3] == "" and out[4].startswith("A & B First")
