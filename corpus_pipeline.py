"""From raw documents to packed training sequences.

Each stage works on what the one before it kept, read back from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm.line_dedup import without_repeated_passages
from hirelake.llm.mixing import mix_stage
from hirelake.llm.near_duplicates import keep_one_of_each_group
from hirelake.llm.packing import pack_stage
from hirelake.llm.quality_rules import keep_good_documents
from hirelake.session import written
from hirelake.sources.inputs import read_input

STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", without_repeated_passages),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_stage),
    ("packing", pack_stage),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents that the rules keep, without repetition, in the mix
    of sources that training wants."""
    docs = read_input(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name)
    return docs
