import math
from collections import Counter

import numpy as np

from martworks.llm import bilinear_lm as lm


def test_base_scores_equal_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(lm, "HEAD", 6)  # so that most words are joined
    rng = np.random.default_rng(0)
    words = ["sun", "rain", "the", "a", "of", "in", "Up", "é"] + [f"w{i}" for i in range(30)]
    texts = [" ".join(x for _ in range(rng.integers(1, 200)) for x in ("one", "two", "three", words[rng.integers(len(words))])) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, "", " \t", "new ONE"])), "doc_id long, text string")
    training = docs.where("doc_id < 50")
    counts, vocabulary = lm.count_words(training, scratch + "/words")
    texts_cut = lm.cut_texts(docs, vocabulary, scratch + "/texts")
    model = lm.train_model(texts_cut.where("doc_id < 50"), vocabulary)
    rows = lm.score_texts(texts_cut, counts, vocabulary, model, scratch + "/scores").collect()
    known = Counter(w for t in texts[:50] for w in lm.tokens(t))
    total, distinct = sum(known.values()), len(known)
    assert len(rows) == 64
    for r in rows:
        t = lm.tokens([*texts, None, "", " \t", "new ONE"][r.doc_id])
        base = sum(math.log10((known[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in t)
        assert (r.n_tokens, r.n_known) == (len(t), sum(known[w] > 0 for w in t)) and abs(r.base_score - base) < 1e-6 * max(1, abs(base))
        assert r.score < 0


def test_training_learns_the_order_of_symbols():
    cycle = np.tile(np.arange(8), 4000)
    noise = np.full(lm.SYMBOLS, 1e-6)
    noise[:8] = 1 / 8
    model = lm.Bilinear.new(noise)
    past = [np.zeros_like(x) for x in model.parts()]
    for i in range(10):
        model.train(cycle, noise / noise.sum(), i, past)
    assert model.log_probabilities(cycle[:100]).mean() > np.log(1 / 8) / 2


def test_symbol_probabilities_add_up_to_one():
    model = lm.Bilinear.new(np.full(lm.SYMBOLS, 1 / lm.SYMBOLS))
    every = np.concatenate([np.array([3, 5, s]) for s in range(lm.SYMBOLS)])
    assert abs(np.exp(model.log_probabilities(every)[::3]).sum() - 1) < 1e-4


def test_words_of_one_symbol_are_told_apart_by_the_word_before(spark, scratch, monkeypatch):
    monkeypatch.setattr(lm, "HEAD", 3)  # the end, one and two: red and bed share a symbol
    texts = ["one red one red two bed two bed one two " * 20] * 20
    docs = spark.createDataFrame(list(enumerate([*texts, "one red", "one bed", "two red", "two bed"])), "doc_id long, text string")
    training = docs.where("doc_id < 20")
    counts, vocabulary = lm.count_words(training, scratch + "/words")
    assert set(vocabulary.symbols) == {lm.END, "one", "two"} and lm.shared_symbol("red") == lm.shared_symbol("bed")
    cut = lm.cut_texts(docs, vocabulary, scratch + "/texts")
    model = lm.train_model(cut.where("doc_id < 20"), vocabulary)
    score = {r.doc_id: r.score for r in lm.score_texts(cut, counts, vocabulary, model, scratch + "/scores").collect()}
    assert score[20] > score[21] + 0.5 and score[23] > score[22] + 0.5

    chances = np.zeros((lm.SHARED, lm.SYMBOLS))
    for r in spark.read.parquet(model.words.path).collect():
        chances[lm.shared_symbol(r.word) - lm.OWN] += np.exp(model.last_symbols() @ np.array(r.vector))
    chances += (lm.MORE / vocabulary.shared_mass())[:, None]  # an unseen word
    assert np.allclose(chances / np.exp(model.words.wholes), 1, atol=1e-4)


def test_training_goes_on_after_the_first_pass(spark, scratch):
    texts = ["a b c d e f g h " * 40] * 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    counts, vocabulary = lm.count_words(docs, scratch + "/words")
    cut = lm.cut_texts(docs, vocabulary, scratch + "/texts")
    symbols = np.array([vocabulary.symbols[w] for w in [lm.END, lm.END, *lm.tokens(texts[0])]])
    once, now = (lm.train_model(cut, vocabulary, **x).log_probabilities(symbols).mean() for x in ({"rounds": 1}, {}))
    assert now > once + 0.05
