import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from martworks.llm.importance_resampling import draw_highest, find_cutoff, importance_scores, resampled_documents_job


def brute_force(docs, target, longest, buckets, percent, min_words):
    """(n_features, weight, score, rank) by row, in plain Python."""
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    def bucket(run):
        return crc32(run.encode()) % buckets

    s = Counter(bucket(r) for _, text in docs for r in runs(text)[1])
    t = Counter(bucket(r) for text in target for r in runs(text)[1])
    big_s, big_t = sum(s.values()), sum(t.values())
    out, able = [], []
    for i, (doc_id, text) in enumerate(docs):
        words, features = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (big_s + buckets) / ((s[b] + 1) * (big_t + buckets)))) for b in map(bucket, features))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
        if len(words) >= min_words:
            able.append(i)
    for rank, i in enumerate(sorted(able, key=lambda i: (-out[i][3], out[i][0]))[:len(able) * percent // 100]):
        out[i][4] = rank + 1
    return sorted(map(tuple, out), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_and_ranks_equal_brute_force(spark, longest):
    docs = [(i, " ".join(f"Wört{i * k % 17} x{k}" for k in range(i % 40))) for i in range(200)]
    docs += [(500, None), (501, ""), (502, "?! \n"), (503, "É " * 5000), (504, "a A a-b 7")]
    target = ["wört3 x1 x2 x3", None, "", "É é"]
    frame = spark.createDataFrame([(*d, 1.5) for d in docs], "doc_id long, text string, score double")
    scored = importance_scores(frame, spark.createDataFrame([(t,) for t in target], "text string"), longest, buckets=97)
    rows = draw_highest(scored, percent=30, min_words=20).select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, rows), key=str) == brute_force(docs, target, longest, 97, 30, 20)


def test_ties_go_to_smaller_ids_and_copies_fill_the_share(spark):
    rows = [(i, 20, 1, 0, 5) for i in range(10)] + [(3, 20, 1, 0, 5)] * 8 + [(None, 20, 1, 0, 5), (99, 19, 1, 0, 50)]
    scored = spark.createDataFrame(rows, "doc_id long, n_words long, n_features long, weight long, score long")
    drawn = {r["rank"]: r.doc_id for r in draw_highest(scored, percent=40).collect() if r["rank"]}  # 7 of 19
    assert drawn == {1: 0, 2: 1, 3: 2, 4: 3, 5: 3, 6: 3, 7: 3}


def test_cutoff_is_the_order_statistic(spark):
    values = [-(1 << 62), -7, -7, 0, 3, 3, 3, 1 << 61]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert [find_cutoff(rows, rows.v, n) for n in range(1, 9)] == sorted(values, reverse=True)


def test_empty_tables(spark, tmp_path):
    for name in ("documents", "benchmark"):
        spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/{name}.parquet")
    assert resampled_documents_job(spark, str(tmp_path)).count() == 0
