import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm.queries import WORD_VOCABULARY, packed_sequences, read_table
from millrace.llm.tokens.packing import chunk_documents, assemble_sequences, pack_chunks
from millrace.llm.tokens.packing_plan import (
    enumerate_exact_packings,
    fit_pattern_counts,
    plan_packing,
)
from millrace.llm.tokens.segments import resolve_tokenizer_path
from millrace.llm.tokens.word_pieces import tokenize_to_bytes
from tests.comparing import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_key,
    documents,
    generate_text,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"


def reference_token_ids(texts, tokenizer_name=WORD_VOCABULARY):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def validate_and_measure_padding(chunks, window):
    """Assert that sequences are contiguous and fit the window, and return the padding ratio."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= window
    return 1 - sum(sequence_lengths.values()) / (window * len(sequence_lengths))


@settings(deadline=None)
@given(
    counts=st.lists(
        st.integers(0, 3) | st.integers(0, 10**10), min_size=1, max_size=24
    ),
    depth=st.integers(1, 4),
)
def test_plan_packs_each_item_exactly_once(counts, depth):
    packed_counts = [0] * len(counts)
    for pattern in plan_packing(np.array([0, *counts]), depth):
        assert sum(pattern.sizes.elements()) <= len(counts)
        for size, count in pattern.sizes.items():
            packed_counts[size - 1] += count * pattern.repeats
    assert packed_counts == counts


def test_fitted_pattern_counts_are_optimal():
    patterns = np.array(list(enumerate_exact_packings(20, 3, 20)))
    matrix = np.array([np.bincount(pattern, minlength=21) for pattern in patterns]).T
    histogram = np.random.default_rng(1).integers(0, 500, 21)
    weights = np.arange(21) / 20
    pattern_counts = fit_pattern_counts(patterns, histogram, weights)
    negative_gradient = matrix.T @ (weights**2 * (histogram - matrix @ pattern_counts))
    assert pattern_counts.min() >= 0 and negative_gradient.max() < 1e-5
    assert np.abs(negative_gradient[pattern_counts > 0]).max() < 1e-5


def test_least_squares_outperforms_greedy_packing():
    histogram = np.zeros(11, int)
    histogram[[4, 3]] = 1000, 2000
    assert sum(pattern.repeats for pattern in plan_packing(histogram, depth=3)) == 1000
    assert sum(pattern.repeats for pattern in plan_packing(histogram, depth=1)) > 1100


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_token_bytes_match_reference_tokenizer(spark, name, by_word):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 5000), "a \x01 b\x01"]
    ids = tokenize_to_bytes(
        F.col("text"), resolve_tokenizer_path(name), by_word=by_word
    )
    actual = collect_by_key(documents(spark, texts).withColumn("ids", ids), "ids")
    assert actual == dict(enumerate(map(as_bytes, reference_token_ids(texts, name))))


def test_documents_can_be_reconstructed_from_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed, seed % 40) for seed in range(200)],
        generate_text(0, 20_000),
    ]
    ids = tokenize_to_bytes(
        F.col("text"), resolve_tokenizer_path(WORD_VOCABULARY), by_word=True
    )
    packed_df = pack_chunks(
        chunk_documents(documents(spark, texts), ids, window=100), window=100
    )
    chunks = packed_df.collect()
    assert validate_and_measure_padding(chunks, 100) < 0.01

    sequences = collect_by_key(
        assemble_sequences(packed_df, window=100), "ids", key="sequence_id"
    )
    assert {len(ids) for ids in sequences.values()} == {400}
    reconstructed = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        remaining_bytes = sequences[chunk.sequence_id][4 * chunk.offset :]
        reconstructed[chunk.doc_id] += remaining_bytes[: 4 * chunk.length]
    assert reconstructed == {
        doc_id: as_bytes([*ids, 2])
        for doc_id, ids in enumerate(reference_token_ids(texts))
    }


def test_duplicate_rows_null_keys_and_skewed_lengths(spark):
    rows = [
        *[(doc_id, 0, 333) for doc_id in range(900)],
        *[(7, 0, 1001)] * 3,
        *[(None, 0, 1)] * 2,
    ]
    chunks_df = with_conflicting_columns(create_dataframe(spark, rows, PIECES_SCHEMA))
    packed_df = pack_chunks(
        chunks_df.withColumn("offset", F.lit(9)), window=1001, length_classes=400
    )
    assert packed_df.count() == len(rows)
    assert validate_and_measure_padding(packed_df.collect(), 1001) < 0.01
    assert_extra_columns_preserved(packed_df)


def test_accepts_empty_input_and_rejects_oversized_chunks(spark):
    assert pack_chunks(create_dataframe(spark, [], PIECES_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="longer than the window"):
        pack_chunks(create_dataframe(spark, [(1, 0, 4097)], PIECES_SCHEMA))


def test_query_matches_reference_on_sample_data(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    texts = collect_by_key(read_table(spark, input_dir, "documents"), "text")
    expected = []
    for doc_id, ids in zip(texts, reference_token_ids(texts.values())):
        for start in range(0, len(ids) + 1, 4096):
            chunk_tokens = [*ids, 2][start : start + 4096]
            expected.append(
                (
                    doc_id,
                    start,
                    len(chunk_tokens),
                    zlib.crc32(as_bytes(chunk_tokens)),
                    len(ids) + 1,
                )
            )
    chunks = packed_sequences(spark, input_dir).collect()
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert validate_and_measure_padding(chunks, 4096) < 0.015
