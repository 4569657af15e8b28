import re

import numpy as np
import pytest

from martworks.llm.fm_index import FmIndex, cut_passages, find_passages, without_spans


def brute_force(text, items, window):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item, passage in items:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), passage or ""))
        for i in range(max(1, len(w) - window + 1) if w else 0):
            phrase = w[i:i + window]
            for j in range(len(words) - len(phrase) + 1):
                if words[j:j + len(phrase)] == phrase:
                    hit |= set(range(j, j + len(phrase)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for _ in range(20):
        symbols = np.append(rng.integers(0, 4, rng.integers(1, 200)), 0)
        index = FmIndex(symbols, 3, sample=5)
        phrases = rng.integers(1, 4, (30, 3))
        lengths = rng.integers(1, 4, 30)
        first, last = index.search(phrases, lengths)
        for p, n, a, b in zip(phrases, lengths, first, last):
            want = [i for i in range(len(symbols) - n + 1) if (symbols[i:i + n] == p[3 - n:]).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == want


@pytest.mark.parametrize("block_bytes", [1 << 24, 20])
def test_passages_equal_brute_force(spark, block_bytes):
    rng = np.random.default_rng(2)
    word = lambda: rng.choice(["a", "B", "é", "d4", "e"])
    texts = [" ".join(word() for _ in range(n)) for n in (0, 1, 3, 40, 200)] * 2 + [None, "", "...", "A-b É" * 300]
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate((2, 4, 5, 9, 12))] + [(7, None), (8, "?"), (1, "a b")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = find_passages(docs, bench, window=4, block_bytes=block_bytes)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        hit = sum(s.last - s.first for s in rows[i].spans)
        assert (rows[i].n_words, hit, list(rows[i]["items"])) == brute_force(text, items, 4)


def test_spans_are_cut_from_the_text():
    assert without_spans("Ab, cd ef! gh", [(1, 3)]) == "Ab, ! gh"
    assert without_spans("é x", [(0, 2)]) == ""


def test_cutting_keeps_clean_and_null_texts(spark, scratch):
    phrase = " ".join(f"b{i}" for i in range(10))
    spark.createDataFrame([("i", phrase)], "item_id string, text string").write.parquet(scratch + "/benchmark.parquet")
    rows = [(1, "clean text", "x"), (2, None, "x"), (3, f"before {phrase} after", "x"), (4, phrase, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = cut_passages(spark, docs, scratch)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text and r.text.split() for r in found.collect()} == {1: ["clean", "text"], 2: None, 3: ["before", "after"]}


def test_texts_are_cut_where_they_are_searched(spark, scratch):
    items = [(i, f"a{i} b{i} c{i}") for i in range(6)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(1, "x a0 b0 c0 y a5 b5 c5 z"), (2, "x y"), (3, None)], "doc_id long, text string")
    for block_bytes in (1 << 24, 10):  # one pass over the texts, and several
        found = find_passages(docs, bench, window=3, block_bytes=block_bytes, cut_text="rest")
        assert {r.doc_id: r.rest and r.rest.split() for r in found.collect()} == {1: ["x", "y", "z"], 2: None, 3: None}
    bench.write.parquet(scratch + "/benchmark.parquet")
    plan = cut_passages(spark, docs, scratch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan  # one Python process for each task
