import os
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martworks.llm.line_rules import judge_documents
from martworks.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_keep_clean_documents_whole(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    docs = read_table(spark, root, "documents")
    counts, before = {}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, before, root).cache()
        assert kept.columns == docs.columns and not kept.join(before, "doc_id", "left_anti").where("doc_id is not null").count()
        counts[name], before = kept.count(), kept
    sizes = [docs.count(), *counts.values()]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    packed = corpus_pipeline.run(spark, root)
    assert packed.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()


def test_empty_tables_and_missing_labels(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, root, name).limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
        read_table(spark, root, name).limit(0 if name == "labels" else 1000).write.parquet(f"{tmp_path}/unlabelled/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
    assert corpus_pipeline.run(spark, f"{tmp_path}/unlabelled").count() > 0


def test_lines_are_cleaned_in_near_linear_time(spark):
    # Made-up lines; each number comes twice, and every third line is blank.
    def text(n):
        return "\n".join("" if i % 3 == 0 else f"this is the line with number {i // 6 * 6 + i % 3} of many" for i in range(n))

    def seconds(n):
        docs = spark.createDataFrame([(1, text(n))], "doc_id long, text string")
        start = time.perf_counter()
        row = judge_documents(docs).select("clean_text", "n_dup_lines").first()
        spent = time.perf_counter() - start
        seen, lines = set(), []
        for line in text(n).split("\n"):
            if not line or line not in seen:
                lines.append(line)
                seen.add(line)
        assert row.clean_text == "\n".join(lines) and row.n_dup_lines == n - len(lines)
        return spent

    seconds(3000)
    assert seconds(96_000) < 12 * seconds(24_000)  # 16 times as long if every line were held against all others


def test_base_counts_equal_brute_force(spark):
    texts = ["#a b\n#a b\n \n \n*$%&|<>", "x\n x\nx\n\n", None, "|\n|", "word " * 49, "word " * 50, " ".join(f"w{i}" for i in range(60))]
    for r in judge_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        lines = [x for x in (r.text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert r.n_symbols == sum((r.text or "").count(c) for c in "#*$%&|<>") and r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and (r.kept is False or not r.base_failed)
    assert r.kept
