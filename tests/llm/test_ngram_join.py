import numpy as np

from martworks.llm.fm_index import words_in
from martworks.llm.ngram_join import choose_bands, connected, one_of_each_class, sketch_documents, text_classes


def brute_force(texts, n=5, threshold=0.8):
    sets = []
    for t in texts:
        w = words_in(t)
        m = min(n, len(w))
        sets.append({tuple(w[i:i + m]) for i in range(len(w) - m + 1)} if w else set())
    alike = [[i != j and bool(a) and bool(b) and len(a & b) >= threshold * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i]] + [label[j] for j in range(len(texts)) if alike[i][j]]) for i in range(len(texts))]
    return label, [sum(row) for row in alike]


def test_classes_and_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("martworks.llm.ngram_join.BLOCK", 7)  # so that buckets have many blocks
    rng = np.random.default_rng(3)
    texts = [None, "", "?!", "one", "One.", "two words"]
    for size, copies in ((60, 30), (200, 10), (40, 5), (8, 3)):
        words = [f"w{x}" for x in rng.integers(0, 10_000, size)]
        for _ in range(copies):
            words = list(words)
            words[rng.integers(size)] = f"x{rng.integers(10_000)}"
            texts += [" ".join(words)] * rng.integers(1, 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in text_classes(sketch_documents(docs)).collect()}
    label, links = brute_force(texts)
    for i, r in rows.items():
        assert (r.class_id, r.n_links) == (label[i], links[i])
    assert {i for i, t in enumerate(texts) if words_in(t) and texts.index(t) == i} - set(rows) == {4} - set(rows)
    kept = one_of_each_class(spark, docs.selectExpr("*", "doc_id as print"), "").collect()
    assert sorted(r.doc_id for r in kept) == sorted({label[i] for i in range(len(texts))})


def test_repeated_rows_and_null_ids(spark):
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (7, "d e f"), (None, "x y"), (3, None), (3, None)]
    kept = one_of_each_class(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(7, "a b c"), (7, "d e f"), (None, "x y"), (3, None), (3, None)]))


def test_long_chain_is_one_class(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101)], "a long, b long")
    assert {(r.node, r.root) for r in connected(chain).collect()} == {(i, 0) for i in range(1, 51)} | {(101, 100)}


def test_bands_reach_the_recall():
    bands = choose_bands(0.8, 0.99, rows=5)
    assert 1 - (1 - 0.8 ** 5) ** bands >= 0.99 > 1 - (1 - 0.8 ** 5) ** (bands - 1)
