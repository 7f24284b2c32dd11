"""From raw documents to token ids: the corpus pipeline.

Each stage takes the documents that the one before it kept, and its result is written as Parquet
before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aloft.llm import decontaminate, line_dedup, near_dedup, piece_bpe, quality
from aloft.sources.tables import read_table, scratch_table, table

STAGES = [
    ("quality classifier", quality.keep_good_documents),
    ("line dedup", line_dedup.strip_boilerplate),
    ("near-duplicate removal", near_dedup.keep_one_of_each_group),
    ("benchmark decontamination", decontaminate.drop_contaminated),
    ("token encoding", piece_bpe.tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, table(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
