import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.dedup.repeats import cut_duplicate_spans, deduplicate_substrings
from millrace.llm.dedup.string_sorting import multikey_quicksort, word_offsets
from millrace.llm.queries import read_table, repeated_passages
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_key,
    documents,
    create_documents_df,
    generate_text,
)


def brute_force_remove_repeats(texts, window):
    """Return the removed byte spans and the remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining_bytes
    return result


def generate_overlapping_texts(window):
    """Generate duplicates, periodic strings and excerpts of roughly the window length.

    About a third of the texts share a common passage.
    """
    rng = random.Random(window)
    source = generate_text(0, 400, "é ü 語 a th")
    shared_passage = generate_text(1, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        source,
        source,
        "\x00" * 400,
        "ab\x00" * 90,
        "x" * (window + 1),
    ]
    texts += ["".join(rng.choices("\x00a", [30, 1], k=600)) for _ in range(5)]
    texts += [source[: window // 2], source[window // 2 : window]]
    for seed in range(2, 120):
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.randint(window // 2, 2 * window)]
        middle = [shared_passage, excerpt, shared_passage[: window + seed % 4 - 2]][
            seed % 3
        ]
        texts.append(
            generate_text(seed, seed % 7) + middle + generate_text(-seed, seed % 5)
        )
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 0, 0, 1, 255]), min_size=19, max_size=200))
def test_multikey_quicksort_is_stable(values):
    data = bytes(values)
    starts = np.arange(len(values) - 18)
    order, is_new = multikey_quicksort(
        np.array(values, np.uint8), starts, word_offsets(0, 19)
    )
    assert order.tolist() == sorted(starts, key=lambda start: data[start : start + 19])
    strings = [data[start : start + 19] for start in order]
    assert is_new.tolist() == [
        current != previous for current, previous in zip(strings, [None, *strings])
    ]


@pytest.mark.parametrize(
    ("window", "bucket_suffixes"), [(100, 10**5), (100, 16), (24, 40), (37, 7)]
)
def test_matches_brute_force_regardless_of_suffix_partitioning(
    spark, window, bucket_suffixes
):
    texts = generate_overlapping_texts(window)
    result_df = cut_duplicate_spans(
        documents(spark, texts), window=window, bucket_suffixes=bucket_suffixes
    )
    assert collect_by_key(result_df, "removed", "kept") == brute_force_remove_repeats(
        dict(enumerate(texts)), window
    )


def test_matches_brute_force_with_range_fan_out_and_segmented_texts(spark, monkeypatch):
    monkeypatch.setattr("millrace.llm.dedup.repeats._MAX_RANGES", 30)
    monkeypatch.setattr("millrace.llm.dedup.repeats._SEGMENT_BYTES", 150)
    monkeypatch.setattr("millrace.llm.dedup.suffix_buckets._WINDOWS_AT_ONCE", 64)
    monkeypatch.setattr("millrace.llm.dedup.suffix_buckets._ROWS_AT_ONCE", 3)
    texts = generate_overlapping_texts(100)
    result_df = cut_duplicate_spans(documents(spark, texts), bucket_suffixes=20)
    assert collect_by_key(result_df, "removed", "kept") == brute_force_remove_repeats(
        dict(enumerate(texts)), 100
    )


@pytest.mark.parametrize("max_ranges", [30, 1000])
def test_matches_brute_force_with_multi_hop_shuffle(
    spark, many_tasks, monkeypatch, max_ranges
):
    monkeypatch.setattr("millrace.llm.dedup.repeats._MAX_RANGES", max_ranges)
    texts = generate_overlapping_texts(100)
    result_df = cut_duplicate_spans(
        documents(spark, texts), bucket_suffixes=20, fan_out=5
    )
    assert collect_by_key(result_df, "removed", "kept") == brute_force_remove_repeats(
        dict(enumerate(texts)), 100
    )


def test_very_long_text(spark):
    long_text = generate_text(3, 200_000)
    texts = [
        long_text + long_text[500:900] + "z" * 300_000,
        long_text[1_048_500:1_048_700],
    ]
    result_df = cut_duplicate_spans(documents(spark, texts))
    assert collect_by_key(result_df, "removed", "kept") == brute_force_remove_repeats(
        dict(enumerate(texts)), 100
    )


def test_duplicate_rows_and_null_and_negative_keys(spark):
    text = generate_text(4, 50)
    docs_df = create_documents_df(
        spark, [(5, text), (-(2**62), text), (-(2**62), text), (None, text)]
    )
    expected = [(None, text.encode()), *[(-(2**62), text.encode())] * 2, (5, b"")]
    assert (
        collect_sorted_rows(cut_duplicate_spans(docs_df), "doc_id", "kept") == expected
    )


def test_deduplication_keeps_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_text(5, 30)
    texts = [f"é{passage}é", f"one ©{passage}è two", passage, None, ""]
    docs_df = documents(spark, texts)
    deduplicated_df = deduplicate_substrings(docs_df)
    assert collect_by_key(deduplicated_df, "text") == {
        0: texts[0],
        1: "one  two",
        3: None,
        4: "",
    }
    assert deduplicated_df.columns == docs_df.columns
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input(spark):
    assert cut_duplicate_spans(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    texts = collect_by_key(read_table(spark, input_dir, "documents"), "text")
    expected = {}
    for doc_id, (spans, remaining_bytes) in brute_force_remove_repeats(
        texts, 100
    ).items():
        size = len(texts[doc_id].encode())
        expected[doc_id] = (
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
    result_df = repeated_passages(spark, input_dir)
    assert (
        collect_by_key(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
