"""From raw documents to token shards: the stages that prepare a training corpus.

Every stage takes all documents that the one before it kept, and hands on Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcredit.llm.decontaminate import find_leaks
from fieldcredit.llm.mixing import mix
from fieldcredit.llm.quality_rules import score_quality
from fieldcredit.llm.shared_files import kept, new_folder
from fieldcredit.llm.shingle_join import one_of_each
from fieldcredit.llm.token_shards import tokenized


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_quality(docs, labels).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 percent of its five-word shingles."""
    return one_of_each(docs, new_folder(spark, "near-duplicates"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, copied or edited."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_leaks(docs, benchmark, new_folder(spark, "leaks")).where(F.size("leaks") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mix(docs, new_folder(spark, "mixing"))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards; return where each document lies in them."""
    return tokenized(spark, docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents`` in ``sf_dir``; return the last one's result."""
    work = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = kept(stage(spark, docs, sf_dir), f"{work}/{number}")
    return docs
