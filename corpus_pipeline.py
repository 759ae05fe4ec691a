"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py INPUT_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output and the input directory. Every stage
except the last preserves the input schema and keeps `n_chars` in sync with the text. All stages
accept an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common.frames import store
from millrace.llm.dedup.near_copies import drop_near_duplicate_docs
from millrace.llm.dedup.repeats import deduplicate_substrings
from millrace.llm.filters.languages import filter_known_languages, fit_language_profiles
from millrace.llm.filters.secrets import redact_secrets
from millrace.llm.queries import build_document_chunks, read_table
from millrace.llm.tokens.packing import pack_chunks
from millrace.scratch import temporary_tables
from millrace.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return filter_known_languages(docs, fit_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near-duplicates."""
    return drop_near_duplicate_docs(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier substrings of 100 bytes or more, and drop documents left empty."""
    return _update_char_count(deduplicate_substrings(docs))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No documents are dropped."""
    return _update_char_count(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, checksum, sequence and offset."""
    return pack_chunks(build_document_chunks(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", filter_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Pack raw documents into training sequences."
    )
    parser.add_argument("input_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with temporary_tables():
        packed_df = run(build_session("corpus pipeline"), args.input_dir)
        packed_df.write.parquet(args.output_dir)


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


if __name__ == "__main__":
    main()
