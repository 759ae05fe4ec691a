"""Report queries that run each operator on a full table, given a session and an input directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `embeddings` (vec_id, embedding)
and `pages` (page_id, url, html), each stored at `<input_dir>/<name>.parquet`. Large outputs are
summarized as a size and a checksum so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.dedup.near_copies import cluster_near_duplicates
from millrace.llm.dedup.repeats import cut_duplicate_spans
from millrace.llm.filters.languages import identify_languages, fit_language_profiles
from millrace.llm.filters.main_text import extract_main_text
from millrace.llm.filters.secrets import PATTERN_KINDS, find_secrets
from millrace.llm.sharding import assign_shards, shard_for_key
from millrace.llm.tokens.packing import chunk_documents, pack_chunks
from millrace.llm.tokens.segments import resolve_tokenizer_path
from millrace.llm.tokens.sentence_pieces import encode_pieces
from millrace.llm.tokens.word_pieces import tokenize_to_bytes
from millrace.llm.vectors.near_copies import link_similar_vectors
from millrace.llm.vectors.neighbours import build_index, nearest_neighbours

PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"

# Per-record storage overhead in a shard, in addition to the text.
_RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the input directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def build_document_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with the word vocabulary and split them into chunks for packing."""
    vocab_path = resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    return chunk_documents(
        docs, tokenize_to_bytes(F.col("text"), vocab_path, by_word=True)
    )


def sentence_piece_ids(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document and report whether its token ids round-trip to the original text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    docs = read_table(spark, input_dir, "documents")
    n_tokens = F.zeroifnull(F.array_size("ids")).cast("bigint").alias("n_tokens")
    encoded_df = encode_pieces(docs, model_path, round_trip="round_trip")
    return encoded_df.select("doc_id", "ids", n_tokens, "round_trip")


def packed_sequences(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and report each chunk's position."""
    chunks_df = build_document_chunks(
        read_table(spark, input_dir, "documents"), tokenizer_dir
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_chunks(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def embedding_near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster embeddings connected by cosine similarity >= 0.95 and keep one per cluster."""
    return link_similar_vectors(read_table(spark, input_dir, "embeddings"))


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per-document statistics after removing previously seen 100-byte substrings."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    return cut_duplicate_spans(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(
    spark: SparkSession, input_dir: str, *, folds: int = 5
) -> DataFrame:
    """Predict every document's language, holding out one of `folds` folds from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    docs = read_table(spark, input_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_profiles(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end` and count the matches for each pattern.

    Pattern spans cover the full match, so an assignment's span starts at the credential name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(
        read_table(spark, input_dir, "documents"), with_names=True
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with a weighted five-word shingle similarity >= 0.8."""
    return cluster_near_duplicates(read_table(spark, input_dir, "documents"))


def embedding_neighbours(
    spark: SparkSession, input_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is divisible by `query_every`."""
    embeddings = read_table(spark, input_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return nearest_neighbours(build_index(embeddings), queries, k)


def document_shards(
    spark: SparkSession, input_dir: str, *, shards: int = 40
) -> DataFrame:
    """Assign documents to shards by key, and also report their shard if one more were added."""
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records = read_table(spark, input_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = shard_for_key(F.col("doc_id"), shards + 1).alias("grown_shard")
    return assign_shards(records, shards).select(
        *records.columns, "shard", "slot", new_shard
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the article text from every page."""
    pages = extract_main_text(read_table(spark, input_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


REPORTS = (
    page_texts,
    document_languages,
    document_near_copies,
    repeated_passages,
    secret_findings,
    sentence_piece_ids,
    packed_sequences,
    document_shards,
    embedding_near_copies,
    embedding_neighbours,
)
