import re
from collections import Counter

import numpy as np

from martworks.llm.line_rules import judge_documents
from martworks.llm.pairwise_ranker import score_documents, train_ranker
from martworks.llm.permuted_shards import assign_shards, permute
from martworks.llm.url_models import judge_urls, train_models


def test_line_rule_counts_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    texts = [None, "", " \n\t", "a", "a b c a b c", "#x\n#x\n\n y \n y "] + [" ".join(rng.choice(list("abcdefgh"), n)) for n in (10, 80, 400)]
    rows = judge_documents(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")).collect()
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(w), len(covered), sum(map(len, w)))
    assert len(rows) == len(texts)


def test_ranker_tells_made_up_junk_from_prose(spark):
    rows = [(i, "It is a fine day and we walk. " * (i % 7 + 1) if i % 2 else "BUY!! $$$ NOW!! " * (i % 5 + 1)) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ranker = train_ranker(docs, docs.selectExpr("doc_id", "int(doc_id % 2) quality").where("doc_id < 60"))
    assert all((r.score >= 0.3) == (r.doc_id % 2 == 1) for r in score_documents(docs, ranker).collect())


def test_every_labelled_document_is_in_a_pair_and_sets_the_threshold(spark):
    from martworks.llm.pairwise_ranker import PARTNERS, STATISTICS, _pairs

    for poor, good in ((3, 50), (50, 3), (7, 7)):
        # The first statistic tells which document it is.
        known = spark.range(1, poor + good + 1).selectExpr("id number", f"id > {poor} good", f"array_repeat(double(if(id > {poor}, id * 1000, id)), {STATISTICS}) x")
        met = [r.d[0] for r in _pairs(known, poor, good).collect()]
        assert len(met) == PARTNERS * max(poor, good)
        assert {-d % 1000 for d in met} == set(range(1, poor + 1)) and {(d + 999) // 1000 for d in met} == set(range(poor + 1, poor + good + 1))
    # More labels than any fixed number: a third of them are poor, and a third of the documents is rejected.
    docs = spark.range(45_000).selectExpr("id doc_id", "repeat('word ', int(id % 3000) + 1) text")
    ranker = train_ranker(docs, docs.selectExpr("doc_id", "int(doc_id % 3000 >= 1000) quality"))
    assert score_documents(docs, ranker).where("score < 0.3").count() == 15_000


def test_shards_are_even_and_gapless(spark):
    for n in (1, 2, 5, 1000):
        assert sorted(permute(np.arange(n), n)) == list(range(n))
    slots = {}
    for r in assign_shards(spark.range(103), ["id"], 7).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and {len(s) for s in slots.values()} == {14, 15}


def test_url_models_and_rules(spark):
    rows = [(f"http://{'casino-win' if i % 3 == 0 else 'garden'}.example.com/en/{i}", i % 3 != 0) for i in range(90)]
    models = train_models(spark.createDataFrame(rows, "url string, accepted boolean"))
    urls = ["http://www.casino-win.example.com/en/7", "http://m.garden.example.com/en/8", "http://A.Example.NET/en/1?x", "http://b.net/x", None, "x"]
    got = [(r.host, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), models).collect()]
    assert [g[2] for g in got[:4]] == ["block", "allow", "allow", "block"]
    assert got[2][:2] == ("a.example.net", "example.net/en/") and got[4][0] == got[5][0] == ""


def test_without_labels_every_document_scores_half(spark):
    docs = spark.createDataFrame([(1, "some text", 9), (2, None, 9)], "doc_id long, text string, score int")
    for labels in (spark.createDataFrame([], "doc_id long, quality int"), docs.selectExpr("doc_id", "1 quality")):
        assert [r.score for r in score_documents(docs, train_ranker(docs, labels)).collect()] == [0.5, 0.5]
