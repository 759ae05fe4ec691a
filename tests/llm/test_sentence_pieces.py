import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from millrace.llm.queries import PIECE_MODEL, read_table, sentence_piece_ids
from millrace.llm.tokens.segments import resolve_tokenizer_path
from millrace.llm.tokens.sentence_pieces import decode_pieces, encode_pieces
from millrace.llm.tokens.viterbi import StreamingViterbi
from tests.comparing import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_key,
    documents,
    generate_text,
)

# Synthetic unigram vocabulary.
SCORES = {
    "a": -3.0,
    "b": -3.5,
    "c": -4.0,
    "ab": -4.5,
    "ba": -4.25,
    "bab": -7.0,
    "abca": -8.75,
}


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def all_segmentations(text):
    if not text:
        yield []
    for piece in SCORES:
        if text.startswith(piece):
            yield from (
                [piece, *rest] for rest in all_segmentations(text[len(piece) :])
            )


@settings(deadline=None)
@given(st.text("abc", max_size=16))
def test_viterbi_finds_most_likely_unigram_segmentation(text):
    pieces = list(StreamingViterbi(SCORES, merged=False).pieces(text))
    assert "".join(pieces) == text
    best_score = max(
        sum(map(SCORES.get, segmentation)) for segmentation in all_segmentations(text)
    )
    assert sum(map(SCORES.get, pieces)) == best_score


def test_viterbi_streams_infinite_input_with_bounded_lookahead():
    chars_read = itertools.count()
    infinite_stream = (
        character for character, _ in zip(itertools.cycle("abcabx"), chars_read)
    )
    pieces = list(
        itertools.islice(
            StreamingViterbi(SCORES, merged=False).pieces(infinite_stream), 3000
        )
    )
    assert pieces[:3] == ["abca", "b", "x"]
    assert next(chars_read) - sum(map(len, pieces)) <= 2 * max(map(len, SCORES))


def test_edge_case_and_long_texts_match_sentencepiece_and_round_trip(
    spark, model_path, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        generate_text(2, 3000).replace(" ", ""),
        "same",
        "same",
    ]
    encoded_df = encode_pieces(documents(spark, texts), model_path)
    decoded_df = decode_pieces(encoded_df, model_path, output="back")
    expected = [
        (None if text is None else library.encode(text), text) for text in texts
    ]
    assert collect_by_key(decoded_df, "ids", "back") == dict(enumerate(expected))
    assert_extra_columns_preserved(decoded_df)


def test_decodes_special_and_invalid_token_ids(spark, model_path, library):
    hello_ids = library.encode("hello")
    id_arrays = [
        [1, *hello_ids, 2],
        [*hello_ids, -1, None, 10**6],
        [library.PieceToId("<0xFF>")],
        [],
    ]
    encoded_df = create_dataframe(
        spark, enumerate(id_arrays), "doc_id bigint, ids array<int>"
    )
    expected = ["hello", "hello" + library.decode([0]) * 3, "\ufffd", ""]
    assert collect_by_key(decode_pieces(encoded_df, model_path), "text") == dict(
        enumerate(expected)
    )


def test_only_whitespace_marker_fails_round_trip(spark, model_path):
    texts = [*EDGE_CASE_TEXTS, "a\u2581b"]
    round_trip_ok = collect_by_key(
        encode_pieces(documents(spark, texts), model_path, round_trip="same"), "same"
    )
    assert [
        texts[doc_id] for doc_id in round_trip_ok if not round_trip_ok[doc_id]
    ] == texts[-1:]


def test_empty_input(spark, model_path):
    encoded_df = encode_pieces(documents(spark, []), model_path)
    assert decode_pieces(encoded_df, model_path).collect() == []


def test_query_matches_reference_on_sample_data(spark, data_dir, library):
    input_dir = str(data_dir / "sf0.001")
    texts = collect_by_key(read_table(spark, input_dir, "documents"), "text")
    expected = {
        doc_id: (ids := library.encode(text), len(ids), True)
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_key(
            sentence_piece_ids(spark, input_dir), "ids", "n_tokens", "round_trip"
        )
        == expected
    )
