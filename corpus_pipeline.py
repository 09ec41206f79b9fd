"""From raw documents to the shards of a training mix.

``run`` applies the stages in order. Each reads what the stage before it wrote,
so a lost executor costs no more than the stage at work. Stages that drop
documents decide about each row, also if its ``doc_id`` is null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import without_benchmark_text
from shelfwise.llm.mixing import mixed_documents
from shelfwise.llm.quality import quality_scores, train_on
from shelfwise.llm.queries import LEAST_QUALITY, SHARDS
from shelfwise.llm.sharding import assign_shards
from shelfwise.llm.similarity_join import near_duplicates
from shelfwise.llm.staging import ROW, by_number, numbered, staged, without_numbers


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train_on(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rows = numbered(docs)
    return without_numbers(rows, quality_scores(by_number(rows), model).filter(f"score < {LEAST_QUALITY}"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row, that with the smallest id, of each group of near duplicates.

    Rows without id come last. Texts without words are no duplicates and stay.
    """
    rows = numbered(docs)
    groups = near_duplicates(by_number(rows)).select(F.col("doc_id").alias(ROW), "component_id")
    groups = staged(groups.join(rows.select(ROW, "doc_id"), ROW), "near-duplicate-groups")
    # Groups go by their smallest row number; where another row has the smallest id, the two change places.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW))[ROW]
    moved = groups.groupBy("component_id").agg(first.alias("first")).filter("first <> component_id")
    moved = staged(moved, "first-documents")
    dropped = groups.filter(F.col(ROW) != F.col("component_id")).select(F.col(ROW).alias("doc_id"))
    dropped = dropped.join(moved.select(F.col("first").alias("doc_id")), "doc_id", "left_anti")
    return without_numbers(rows, dropped.union(moved.select("component_id")))


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return without_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def weighted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents so that sources reach their target weights."""
    return mixed_documents(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put every document of the mix into a shard of near-equal bytes."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("mixing sources", weighted_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each stored before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
