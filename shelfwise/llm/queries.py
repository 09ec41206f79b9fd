"""Ready-made jobs over a folder of tables.

Each takes the session and the folder that holds ``documents.parquet`` and the
other tables, and returns a DataFrame over all of their rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import benchmark_hits
from shelfwise.llm.labelled_pages import labelled_page
from shelfwise.llm.line_dedup import without_repeated_lines
from shelfwise.llm.main_text import main_text
from shelfwise.llm.mixing import with_copies
from shelfwise.llm.packing import packed_sequences
from shelfwise.llm.personal_data import CERTAIN, personal_data
from shelfwise.llm.quality import quality_scores, train_on
from shelfwise.llm.ranked_search import ranked_documents
from shelfwise.llm.sharding import assign_shards
from shelfwise.llm.similarity_join import near_duplicates
from shelfwise.llm.token_counts import token_counts
from shelfwise.llm.vector_search import nearest_vectors

SHARDS = 24
#: Composed pages that train the model of main text.
TRAINING_PAGES = 600
#: The token that ends each document in a packed sequence.
END_TOKEN = 2
#: Texts that score below are rejected.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document are benchmark text, and from which items."""
    hits = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document; the vocabulary defaults to a byte-level one in the folder ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts(_table(spark, folder, "documents"), path)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word n-grams are at least 85 % alike."""
    return near_duplicates(_table(spark, folder, "documents"), width=4, percent=85)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of near-equal bytes and a place in it for each document."""
    return assign_shards(_table(spark, folder, "documents").select("doc_id", "text"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in each document, and how many there are of the certain kinds."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    certain = F.filter("found", lambda s: s.kind.isin(*CERTAIN))
    of = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return personal_data(_table(spark, folder, "documents")).select(
        "doc_id", *map(of, CERTAIN), F.sha2(joined(certain), 256).alias("base_sha256"), joined("found").alias("spans"),
        F.col("found.score").alias("scores"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses, and a digest of what it keeps."""
    return without_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return with_copies(_table(spark, folder, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page, by a model trained on composed pages."""
    labelled = spark.createDataFrame([(labelled_page(seed),) for seed in range(TRAINING_PAGES)], "html string")
    found = main_text(_table(spark, folder, "pages"), labelled)
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the labelled ones."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").filter(~held_out).select("doc_id", "quality")
    return quality_scores(docs, train_on(docs, labels)).select(
        "doc_id", held_out, "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    return ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 20)


def training_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens stand in sequences of 4,096; the tokenizer defaults to one in the folder ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(_table(spark, folder, "documents"), path, END_TOKEN).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
