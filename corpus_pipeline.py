"""From raw documents to a sharded training mix.

Toxic documents go, one document of each group of near duplicates stays,
documents that hold benchmark items go, the sources are mixed to their target
weights, and what is left is dealt into shards. Each stage is written as
Parquet and read again by the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tolvane.llm.decontamination import find_leaks
from tolvane.llm.mixing import mixed_documents
from tolvane.llm.rows import documents, without_keys
from tolvane.llm.sharding import shard_documents
from tolvane.llm.similar_texts import one_of_each_group
from tolvane.llm.toxicity import learn_reader, letter_model, without_toxic
from tolvane.session import job_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return without_toxic(docs, learn_reader(docs, labels, letter_model(docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_keys(docs, find_leaks(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the sharded mix."""
    folder, docs = job_folder(spark, f"corpus_pipeline/{uuid.uuid4().hex}"), documents(spark, sf_dir)
    for place, (name, stage) in enumerate(STAGES):
        written = f"{folder}/{place}_{name}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
