"""Convert raw documents into packed training sequences using the `snapmart.llm` operators.

    python corpus_pipeline.py TABLES OUTPUT [--shards FOLDER]

Each stage consumes the previous stage's output. All but the last preserve the input columns.
Null and empty texts are treated as empty documents and deduplicated to one. Rows with a null
`doc_id` are dropped at the near-duplicate stage, and an empty table produces an empty result.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapmart.llm.exact_dedup import drop_exact_duplicates
from snapmart.llm.jaccard_join import link_near_duplicate_texts
from snapmart.llm.mixing import mix_sources
from snapmart.llm.packing import assemble_sequences, pack_documents
from snapmart.llm.queries import (
    QUALITY_THRESHOLD,
    fit_quality_classifier,
    read_table,
    word_tokeniser,
)
from snapmart.llm.runtime import LowDiskScratch, filter_by_doc_ids
from snapmart.llm.shards import write_sequence_shards
from snapmart.session import get_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labels in `sf_dir` and drop documents scoring below the threshold."""
    return docs.filter(
        fit_quality_classifier(spark, sf_dir).score("text") >= QUALITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return filter_by_doc_ids(docs, link_near_duplicate_texts(docs).filter("kept"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to 90% of the tokens, balancing sources as evenly as possible without repeating documents."""
    docs_with_counts = docs.withColumn("n_tokens", word_tokeniser().count("text"))
    return filter_by_doc_ids(
        docs, mix_sources(docs_with_counts, budget_share=0.9, max_epochs=1)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into cost-balanced 2048-token sequences and return the pieces with their token ids."""
    return pack_documents(docs, word_tokeniser())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result to shared storage."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with LowDiskScratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return LowDiskScratch(spark).save(last_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    parser.add_argument(
        "--shards",
        help="new folder for the padded sequences, as binary shards in training order",
    )
    args = parser.parse_args(argv)
    pieces = run(get_session(), args.tables)
    pieces.write.parquet(args.output)
    if args.shards:
        pad_id = word_tokeniser().end_id
        write_sequence_shards(assemble_sequences(pieces, pad_id), args.shards, pad_id)


if __name__ == "__main__":
    main()
