"""The text operators against brute force, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
import uuid
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_copies
from starsmith.llm import ngram_join
from starsmith.llm.additive import fit_additive
from starsmith.llm.decontaminate import benchmark_passages
from starsmith.llm.lexicon import Lexicon
from starsmith.llm.licences import licence_notices, templates
from starsmith.llm.links import components
from starsmith.llm.near_vectors import near_vector_classes
from starsmith.llm.ngram_join import band_keys, bands, similar_text_classes
from starsmith.llm.packing import fill_windows, pack_documents
from starsmith.llm.quality import quality_scores
from starsmith.llm.sections import section_tokens
from starsmith.llm.suffix_tree import score_texts
from starsmith.llm.toxicity import learn_terms, toxicity_scores
from starsmith.llm.url_rules import judge_urls

SCHEMA = "doc_id long, text string, source string, score double, component_id string"


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: near and exact copies, shared passages, empty, NULL, short and long ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    passage = rng.choices(vocabulary, k=60)
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "One", 5: "one two three four", 6: "one two three four five"}
    for k in range(7, 60):
        own = rng.choices(vocabulary, k=rng.choice([6, 12, 40, 300]))
        out[k] = " ".join(own + passage if k % 4 == 0 else own)
    for k in range(60, 130):  # copies with a few words changed
        own = (out[rng.randrange(7, k)] or "").split(" ")
        for _ in range(rng.randrange(0, 1 + len(own) // 40 + 1)):
            own[rng.randrange(len(own))] = rng.choice(vocabulary)
        out[k] = " ".join(own)
    out[130] = "long " * 30_000
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names clash with results."""
    return spark.createDataFrame([(k, t, None if k % 5 == 0 else f"s{k % 3}", 1.0, "x") for k, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def test_similar_texts_equal_brute_force(docs, no_docs, texts):
    sets = {}
    for k, text in texts.items():
        words = words_of(text)
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    low = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    assert len(links) > 20
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_text_classes(docs).collect()}
    assert found == {k: (len(sets[k]), low[k]) for k in sets}
    assert similar_text_classes(no_docs).count() == 0
    twice = similar_text_classes(docs.where("doc_id < 9").union(docs.where("doc_id = 6"))).collect()
    assert len(twice) == 10


def test_small_unlike_sets_share_no_key():
    rng = np.random.default_rng(1)
    for size in range(1, 8):
        sets = [np.unique(rng.integers(1, 1 << 63, size).astype(np.uint64)) for _ in range(300)]
        for band in bands(50, 80):
            if band.low <= size <= band.largest and band.parts == 1:
                keys, _ = band_keys(band, sets)
                assert len(np.unique(keys)) == len(keys)
    assert all(band.low > 3 for band in bands(50, 80))  # up to three elements, only equal sets are alike enough


def test_large_groups_compared_in_blocks(docs, texts, monkeypatch):
    whole = sorted(similar_text_classes(docs).collect())
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 2)
    assert sorted(similar_text_classes(docs).collect()) == whole


def test_sets_of_marked_documents_need_little_memory():
    marks = np.zeros(ngram_join.MARKS // 8, np.uint8)
    marks[1] = 0b100
    rows = pa.RecordBatch.from_pydict({"doc_id": pa.array([3, 10, ngram_join.MARKS + 10]), "text": ["a b c", "d e f", "g h i"]})
    tracemalloc.start()
    found = [k for batch in ngram_join._sets(5, marks)(iter([rows])) for k in batch.column("id").to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [10, ngram_join.MARKS + 10]
    assert peak < 16 << 20


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 20)] + [(40, k) for k in range(41, 60)] + [(70, 71), (71, 71), (72, 70), (71, 72)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 21), 1), **dict.fromkeys(range(40, 60), 40), **dict.fromkeys((70, 71, 72), 70)}


def test_pairs_of_many_shared_keys_are_found_once(spark, monkeypatch, tmp_path):
    """Near copies share most of their keys; a pair across classes is not given again for each."""
    def counted(percent):
        def run(rows):
            found = unlinked(percent)(rows)
            (tmp_path / uuid.uuid4().hex).write_text("\n".join(f"{a} {b}" for a, b in zip(found["a"].to_pylist(), found["b"].to_pylist(), strict=True)))
            return found
        return run

    unlinked = ngram_join._unlinked
    monkeypatch.setattr(ngram_join, "_unlinked", counted)
    rng = random.Random(5)
    base = [f"w{k}" for k in range(150)]
    texts = []
    for k in range(60):  # texts made up for the test: all but the first differ in one word, and half have another end too
        words = list(base) if k % 2 == 0 else base[:138] + [f"x{j}" for j in range(12)]
        if k:
            words[rng.randrange(5, 130)] = f"y{k}"
        texts.append((k, " ".join(words)))
    found = similar_text_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0, 1}
    pairs = [line for file in tmp_path.iterdir() for line in file.read_text().split("\n") if line]
    assert 0 < len(set(pairs)) and len(pairs) < 2 * len(set(pairs))


def test_repeated_rows_are_copies(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(1, text), (1, text), (1, "another text"), (2, text), (3, "alone"), (None, text), (None, text)], "doc_id long, text string")
    kept = [(r["doc_id"], r["text"]) for r in drop_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, text), (1, "another text"), (3, "alone"), (None, text), (None, text)], key=str)


def test_text_probabilities_equal_counts(docs, no_docs, texts):
    rows = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 4 != 1).collect()}
    tokens = {k: [*words_of(t), "\n"] for k, t in texts.items()}
    counts = Counter(w for k, t in tokens.items() if k % 4 != 1 for w in t)
    total = sum(counts.values())
    for k, own in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (rows[k]["n_tokens"], rows[k]["n_known"], rows[k]["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert rows[k]["base_score"] == pytest.approx(base)
        assert rows[k]["score"] <= 0
    assert score_texts(no_docs, F.lit(True)).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 16))
    x[500:900] = x[rng.integers(0, 60, 400)] + rng.normal(scale=0.02, size=(400, 16))
    x[900:940] = x[7]
    odd = [(1500, None, 1), (1501, [], 1), (1502, [0.0] * 16, 1), (1503, [float("nan")] * 16, 1), (1504, [None] * 16, 1), (1505, x[7].tolist(), None), (1506, x[7, :9].tolist(), 1)]
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(x)] + odd
    found = {r["vec_id"]: r for r in near_vector_classes(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    alike = (unit @ unit.T >= 0.98) & (np.arange(1500)[:, None] % 2 == np.arange(1500) % 2)
    want, got = alike.sum(1) - 1, np.array([found[k]["n_links"] for k in range(1500)])
    assert (got <= want).all() and got.sum() >= 0.98 * want.sum() > 1000
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k, *_ in odd)


def test_url_rules_longest_wins(spark):
    urls = ["http://a.net/x", "https://WWW.Example.NET/en/1?q", "http://example.net/de/", "http://net", "no scheme", None, "http://org/fr/a#b", "http://notexample.com/de/", "http://m.example.com/de/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")], "host string, path string, verdict string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages.union(pages.limit(1)), rules).collect()}
    assert found == {
        0: ("a.net", "/x", "net/", "block"), 1: ("www.example.net", "/en/1", "example.net/en/", "allow"), 2: ("example.net", "/de/", "net/", "block"),
        3: ("net", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("org", "/fr/a", "org/fr/", "allow"),
        7: ("notexample.com", "/de/", None, "allow"), 8: ("m.example.com", "/de/x", "example.com/de/", "block")}


def test_packing_gives_every_token_once(docs, no_docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = tokenizers.Tokenizer.from_file(path)
    want = {k: np.array([*own.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for k, t in texts.items()}
    pieces = sorted(pack_documents(docs, path, 1, 256).collect(), key=lambda r: r["start"])
    for k, ids in want.items():
        assert b"".join(bytes(r["ids"]) for r in pieces if r["doc_id"] == k) == ids
    sequences: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())  # no padding
    assert pack_documents(no_docs, path, 1).count() == 0
    counted = section_tokens(docs, path).groupBy("doc_id").agg(F.sum("n_tokens"), F.max("end")).collect()
    assert {r[0]: (r[1], r[2]) for r in counted} == {k: (len(want[k]) // 4 - 1, len(t or "")) for k, t in texts.items()}


def test_windows_keep_the_mixture():
    sizes = [("a", 900), ("b", 300)] * 200
    got = fill_windows(sizes, {"a": 0.75, "b": 0.25}, {}, 2048)
    for first in range(0, 110, 10):  # ten windows hold a quarter of b, within a piece
        held = sum(n for k, _, n, sequence, _ in got if first <= sequence < first + 10 and sizes[k][0] == "b")
        assert abs(held - 5120) <= 1024


def test_benchmark_passages_with_edits(spark, no_docs):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdef", k=5)) for _ in range(3000)]
    items = [rng.choices(vocabulary, k=rng.randint(15, 50)) for _ in range(12)]
    rows = []
    for k in range(60):
        around = rng.choices(vocabulary, k=80)
        item = list(items[k % 12])
        for _ in range(k // 12 * len(item) // 25):  # up to 16 % changed
            item[rng.randrange(len(item))] = "changed"
        rows.append((k, " ".join(around[:k] + item + around[k:])))
        rows.append((100 + k, " ".join(around)))
    rows += [(500, None), (501, ""), (502, " ".join(items[0][:5]))]
    benchmark = spark.createDataFrame([*((k, " ".join(w).upper()) for k, w in enumerate(items)), (90, None), (91, "")], "item_id long, text string")
    found = benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(k, k % 12) for k in range(60)}
    assert all(r["first_word"] == r["doc_id"] for r in found if r["edits"] == 0)
    assert benchmark_passages(no_docs, benchmark).count() == 0


def test_licence_notices(spark, no_docs):
    docs = spark.createDataFrame([(1, "text\nreleased under the  MIT license!\nmore"), (2, "Licensed under CC BY-NC 4.0"), (3, "the license of the house"), (4, None), (5, "")], "doc_id long, text string")
    assert {(r["doc_id"], r["line"], r["licence"]) for r in licence_notices(docs).collect()} == {(1, 1, "MIT"), (2, 0, "CC-BY-NC-4.0")}
    assert licence_notices(no_docs).count() == 0


def test_licence_texts_and_notices_across_lines(spark):
    full = {(name, len(text)): text for name, text in templates() if len(text) > 300}
    assert {"MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0"} <= {name for name, _ in full}
    want, rows = set(), []
    for k, ((name, _), text) in enumerate(full.items()):
        rows.append((k, "Copyright of the house\n\n# " + text.strip().replace("\n", "\n# ") + "\nprint(1)"))
        want.add((k, 2, name))
    rows += [(100, "This tool is released\nunder the MIT\nLicense."), (101, "You may copy it, as it is licensed under the MIT License. Have fun with it"),
             (102, "Licensed under the MIT License.\n" * 3), (103, "Licensed under the"), (104, "MIT License")]
    want |= {(100, 0, "MIT"), (101, 0, "MIT"), (102, 0, "MIT"), (102, 1, "MIT"), (102, 2, "MIT")}
    found = licence_notices(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r["doc_id"], r["line"], r["licence"]) for r in found) == sorted(want)


def test_lexicon_finds_one_edit():
    lexicon = Lexicon(["dreadful", "vile", "grim*"])
    assert [lexicon.match(w) for w in ("dreadful", "dredful", "draedful", "vile", "vil", "grimmest", "x", "")] == [(0, 0), (1, 0), (1, 0), (0, 2), None, (0, 1), None, None]


def test_models_learn_and_hold_out(spark, no_docs):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("lmnoprst", k=6)) for _ in range(800)]
    rows = []
    for k in range(600):  # invented insults in every third text; every fifth text repeats itself
        own = rng.choices(vocabulary, k=60)
        own = own[:4] * 15 if k % 5 == 0 else own
        if k % 3 == 0:
            for _ in range(3):
                own[rng.randrange(60)] = rng.choice(["blockhead", "nitwitted", "dunderpate"])
        rows.append((k, " ".join(own), int(k % 3 == 0), int(k % 5 != 0)))
    rows += [(900, None, None, None), (901, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, good int")
    known = F.crc32(F.col("doc_id").cast("string")) % 4 != 0
    for score, label in ((toxicity_scores, "toxic"), (quality_scores, "good")):
        labels = docs.where(known).where(f"{label} is not null").select("doc_id", F.col(label).alias("label"))
        found = {r["doc_id"]: r["score"] for r in score(docs.select("doc_id", "text"), labels).collect()}
        held = [(found[r[0]] >= 0.5) == bool(r[2 if label == "toxic" else 3]) for r in rows if r[0] < 900 and zlib.crc32(str(r[0]).encode()) % 4 == 0]
        assert len(found) == 602 and np.mean(held) > 0.97
        assert score(docs.select("doc_id", "text"), labels.limit(0)).where("abs(score - 0.5) > 1e-6").count() == 0
        assert score(no_docs, labels).count() == 0


def test_toxicity_keeps_the_labels_shares(spark):
    # Invented texts: a tenth is toxic, and half of that says so by an invented insult.
    rows = [(k, "calm words here" + (" blockhead" if k % 20 == 0 else ""), int(k % 10 == 0)) for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    for sample_rows in (200, 6000):
        scores = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, docs.select("doc_id", "label"), sample_rows).where("doc_id < 2").collect()}
        assert scores[1] == pytest.approx(100 / 1900, abs=0.03) and scores[0] > 0.9


def test_words_of_any_length_mark_toxic_texts(spark):
    # Invented insults: one of three letters, one of 45.
    insults = ["zog", "blockhead" * 5]
    rows = [(k, "calm words here" + (f" {insults[k // 10 % 2]}!" if k % 10 == 0 else ""), int(k % 10 == 0)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    assert set(insults) <= set(learn_terms(docs))
    scores = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, docs.select("doc_id", "label")).where("doc_id < 20").collect()}
    assert min(scores[0], scores[10]) > 0.9 and scores[1] < 0.1
    lexicon = Lexicon(insults)
    assert [lexicon.match(w) for w in (insults[0], "zogg", insults[1], insults[1][1:])] == [(0, 1), None, (0, 0), None]


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    assert ((fit_additive(x[:3000], y[:3000]).score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.85
