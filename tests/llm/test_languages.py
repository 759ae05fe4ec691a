import re
import zlib
from collections import Counter
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from millrace.llm.filters.languages import (
    identify_languages,
    filter_known_languages,
    fit_language_profiles,
)
from millrace.llm.queries import document_languages, read_table
from tests.comparing import create_dataframe, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_key,
    documents,
    generate_text,
)

# Syllables for each synthetic test language.
SYLLABLES = {
    "aa": "ba de ki lo th ou",
    "bb": "sch ün ge ber ei en",
    "cc": "ка ло ми ст ен",
}
LABELLED_TEXTS = [
    (lang, generate_text(n, 80, syllables))
    for lang, syllables in SYLLABLES.items()
    for n in range(9)
]


def train_language_profiles(spark, rows, **options):
    labelled_df = create_dataframe(spark, rows, "lang string, text string")
    return fit_language_profiles(labelled_df.repartition(3), **options)


def top_ngrams(text, limit):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:limit]


def reference_detect_language(text, profile_size, max_ngrams):
    if not (ngrams := top_ngrams(text or "", max_ngrams)):
        return "und", 0.0
    distances = []
    for lang in SYLLABLES:
        profile = top_ngrams(
            " ".join(t for label, t in LABELLED_TEXTS if label == lang), profile_size
        )
        rank_diffs = [
            abs(profile.index(ngram) - i)
            for i, ngram in enumerate(ngrams)
            if ngram in profile
        ]
        distances.append(
            (sum(rank_diffs) + profile_size * (len(ngrams) - len(rank_diffs)), lang)
        )
    distance, lang = min(distances)
    return lang, pytest.approx(1 - distance / (profile_size * len(ngrams)))


@pytest.mark.parametrize("slice_size", [1 << 20, 37])
def test_predictions_match_reference_implementation(spark, monkeypatch, slice_size):
    monkeypatch.setattr("millrace.llm.filters.languages._SLICE", slice_size)
    unusable_rows = [(None, "zzz"), ("dd", None), ("ee", "42")]
    profiles = train_language_profiles(
        spark, LABELLED_TEXTS + unusable_rows, profile_size=80
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            generate_text(99, n, syllables)
            for syllables in SYLLABLES.values()
            for n in (2, 500)
        ],
    ]
    result_df = identify_languages(documents(spark, texts), profiles, text_grams=50)
    expected = {
        doc_id: reference_detect_language(text, 80, 50)
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_key(result_df, "lang_pred", "score") == expected
    assert_extra_columns_preserved(result_df)


def test_very_long_text_is_not_truncated(spark):
    text = (
        generate_text(1, 5, SYLLABLES["aa"])
        + " 1" * 2_000_000
        + generate_text(2, 300_000, SYLLABLES["bb"])
    )
    result_df = identify_languages(
        documents(spark, [text]), train_language_profiles(spark, LABELLED_TEXTS)
    )
    assert result_df.first().lang_pred == "bb"


def test_filter_keeps_only_known_languages(spark):
    texts = [
        generate_text(50, 40, SYLLABLES["aa"]),
        "bade",
        "日本語のテキスト",
        "1 2 3",
        "",
        None,
    ]
    docs_df = documents(spark, texts).withColumn("score", F.lit(-1))
    filtered_df = filter_known_languages(
        docs_df, train_language_profiles(spark, LABELLED_TEXTS)
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [(0, -1), (1, -1)]
    assert collect_sorted_rows(
        filter_known_languages(docs_df, train_language_profiles(spark, [])), "doc_id"
    ) == [(0,), (1,), (2,)]


def test_filter_drops_noise_in_known_script_and_keeps_sample_documents(spark, data_dir):
    docs_df = read_table(spark, str(data_dir / "sf0.01"), "documents")
    profiles = fit_language_profiles(docs_df)
    assert filter_known_languages(docs_df, profiles).count() == docs_df.count()
    noise_texts = [
        generate_text(1, 200, " ".join(ascii_lowercase)),
        generate_text(2, 200, "wsz czy krz yb ky uk"),
    ]
    assert (
        filter_known_languages(documents(spark, noise_texts), profiles).collect() == []
    )


def test_filter_keeps_large_alphabet_language_despite_low_score(spark):
    alphabet = " ".join(map(chr, range(0x4E00, 0x4E00 + 3000)))
    profiles = train_language_profiles(
        spark, [*LABELLED_TEXTS, ("dd", generate_text(1, 20_000, alphabet))]
    )
    docs_df = documents(spark, [generate_text(2, 200, alphabet)])
    assert identify_languages(docs_df, profiles).first().score < 0.3
    assert filter_known_languages(docs_df, profiles).count() == 1


def test_empty_training_set_and_empty_input(spark):
    result_df = identify_languages(
        documents(spark, ["word"]), train_language_profiles(spark, [])
    )
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("und", 0.0)]
    assert (
        identify_languages(
            documents(spark, []), train_language_profiles(spark, LABELLED_TEXTS)
        ).collect()
        == []
    )


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    labels = collect_by_key(read_table(spark, input_dir, "documents"), "lang")
    predictions = collect_by_key(
        document_languages(spark, input_dir), "held_out", "lang_pred", "score"
    )
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert {doc_id for doc_id in labels if predictions[doc_id][0]} == set(held_out_ids)
    assert sum(
        predictions[doc_id][1] == labels[doc_id] for doc_id in held_out_ids
    ) > 0.97 * len(held_out_ids)
    assert all(0 <= score <= 1 for *_, score in predictions.values())
