"""The corpus pipeline: documents in, packed training sequences out.

``STAGES`` names the stages in order.  Each takes (spark, docs, root): the
documents its predecessor kept and the folder that holds the other tables.
:func:`run` writes what each stage returns as Parquet and reads it again as
the next one's input, so no stage is computed twice and a lost executor costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks.llm.curve_packing import pack_stage
from martworks.llm.fm_index import cut_passages
from martworks.llm.line_rules import keep_good_documents
from martworks.llm.ngram_join import one_of_each_class
from martworks.llm.pairwise_ranker import keep_strong_documents
from martworks.session import new_run_dir
from martworks.sources.tables import read_table

STAGES = [
    ("quality rules", keep_good_documents),
    ("quality classifier", keep_strong_documents),
    ("n-gram Jaccard join", one_of_each_class),
    ("benchmark decontamination", cut_passages),
    ("packing", pack_stage),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in the folder ``root``."""
    docs = read_table(spark, root, "documents")
    folder = new_run_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{i + 1}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
