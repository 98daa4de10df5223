"""Queries that run each operator with production settings on a folder containing one `<table>.parquet` per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from snapmart.llm.chat import format_conversations
from snapmart.llm.embedding_dedup import link_near_duplicate_vectors
from snapmart.llm.exact_dedup import mark_exact_duplicates
from snapmart.llm.jaccard_join import link_near_duplicate_texts
from snapmart.llm.licences import scan_licences
from snapmart.llm.mixing import mix_sources
from snapmart.llm.packing import pack_documents
from snapmart.llm.quality import CompressionClassifier, fit_compression_classifier
from snapmart.llm.shards import write_training_shards
from snapmart.llm.substring_dedup import remove_repeated_passages
from snapmart.llm.tokens import Tokeniser
from snapmart.sources.scratch import new_scratch_path

# Dropping a good document costs more than keeping a bad one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokeniser() -> Tokeniser:
    """Load the tokeniser used for token budgets and sequence packing."""
    return Tokeniser.from_file("word_bpe_49k.json", end_id=1)


def is_held_out() -> Column:
    """Flag the 20% of document ids whose labels are held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_quality_classifier(spark: SparkSession, folder: str) -> CompressionClassifier:
    """Fit the classifier on the folder's documents, excluding held-out labels."""
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return fit_compression_classifier(
        read_table(spark, folder, "documents"), train_labels
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licences(read_table(spark, folder, "documents"))


def training_shard_index(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write all documents as shuffled, lossless token shards (to scratch by default) and return the sequence index."""
    tokeniser = Tokeniser.from_file("byte_bpe_50k.json", end_id=50256)
    return write_training_shards(
        read_table(spark, folder, "documents"),
        target or new_scratch_path(spark),
        tokeniser,
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors within each label by linking pairs with a cosine similarity of at least 0.98."""
    return link_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.98, within="label"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to its canonical copy: the one with the same text and the largest id."""
    docs = read_table(spark, folder, "documents").withColumn(
        "text_sha256", sha2(coalesce("text", lit("")), 256)
    )
    return mark_exact_duplicates(docs, keep="largest", carry=["text_sha256"])


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a corpus-sized mix, weighting sources as uniformly as a limit of 1.25 epochs per source allows."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(
        docs.withColumn("n_tokens", word_tokeniser().count("text")), max_epochs=1.25
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's placement in 2048-token sequences, with a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), word_tokeniser())
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good and whether it meets `QUALITY_THRESHOLD`."""
    score = fit_quality_classifier(spark, folder).score("text").alias("score")
    scored = read_table(spark, folder, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, returning word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), width=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by linking pairs with a Jaccard similarity of at least 0.8 over five-word shingles."""
    return link_near_duplicate_texts(read_table(spark, folder, "documents"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as training text, with the spans of the assistant's messages."""
    return format_conversations(read_table(spark, folder, "conversations"))
