"""Language identification based on character n-gram rank order.

See Cavnar and Trenkle, "N-gram-based text categorization" (1994). A profile lists the top n-grams
of a text or language in descending order of frequency. The distance between a text and a language
is the sum of the rank differences of the text's n-grams (the "out-of-place" measure).

N-grams are one to three characters long and come from lowercased words padded with a space on each
side. Each is packed into an integer at 21 bits per character, which also breaks frequency ties.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import evaluate_once, all_not_null
from millrace.llm.common.arrays import python_values, slices_by_size, slices_by_count
from millrace.llm.common.frames import unique_column_name

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_SPACE = ord(" ")
_CHARACTER_BITS = 21
_SLICE = 1 << 20
# Sentinel that no real n-gram encodes to. It holds the total count, so it always ranks first.
_ANY_GRAM = 0


class LanguageProfiles:
    """Ranked n-gram profiles for each language, with at most `size` n-grams per profile.

    `coverage` is the expected fraction of n-grams in unseen text that appear in its language's
    profile. It is close to 1 for small alphabets and much lower for large alphabets or small
    training sets.
    """

    def __init__(
        self,
        profiles: Mapping[str, Sequence[int]],
        coverage: Mapping[str, float],
        size: int,
    ):
        self.languages = sorted(profiles)
        self.coverage = dict(coverage)
        self.size = size
        self._profiles = [
            np.array(profiles[language], np.int64) for language in self.languages
        ]

    def rank_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted n-grams and a matrix of their ranks in each language.

        N-grams missing from a language get an out-of-range rank. The last row is the fallback for
        n-grams missing from every language.
        """
        ngrams = np.unique(np.concatenate([*self._profiles, [np.iinfo(np.int64).max]]))
        missing_rank = 2 * self.size
        ranks = np.full(
            (len(ngrams), len(self.languages)),
            missing_rank,
            np.min_scalar_type(missing_rank),
        )
        for language_idx, profile in enumerate(self._profiles):
            ranks[np.searchsorted(ngrams, profile), language_idx] = np.arange(
                len(profile)
            )
        return ngrams, ranks


def fit_language_profiles(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    profile_size: int = 1000,
) -> LanguageProfiles:
    """Fit an n-gram profile for each label, ignoring rows with a null text or label.

    Counts are pre-aggregated before the shuffle, so a dominant language does not cause skew. Only
    the profiles are collected to the driver, and at most `MAX_LANGUAGES` are allowed.
    """
    labelled_df = docs.filter(all_not_null(text, label)).select(
        F.col(label).cast("string").alias("language"),
        F.make_valid_utf8(text).alias("text"),
    )
    rank_window = Window.partitionBy("language").orderBy(F.desc("count"), "gram")
    ranked_df = (
        labelled_df.mapInArrow(
            _count_by_language, "language string, gram bigint, count bigint"
        )
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= profile_size + 1)
        .groupBy("language")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "gram", "count"))).alias("top")
        )
        .select("language", "top.gram", "top.count")
    )
    profiles, coverage = {}, {}
    for language, (_, *ngrams), (total, *counts) in ranked_df.take(MAX_LANGUAGES + 1):
        profiles[language] = ngrams
        # Discount the first occurrence of each n-gram, when it was still unseen.
        coverage[language] = (sum(counts) - len(counts)) / total
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"{label} holds more than {MAX_LANGUAGES} languages")
    return LanguageProfiles(profiles, coverage, profile_size)


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    text: str = "text",
    text_grams: int = 300,
) -> DataFrame:
    """Add the predicted language (`lang_pred`) and its `score`, based on each row's full text.

    The `text_grams` most frequent n-grams are compared with each profile. The score is 1 if all
    ranks match and 0 if the profile contains none of them. Ties are broken by language name. Null
    texts and texts without letters get `und` with score 0, as do all rows if `profiles` is empty.
    Rows are classified independently, and existing columns with the same names are overwritten.
    """

    @F.arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _LanguageClassifier(profiles, min(text_grams, profiles.size))
        for texts in batches:
            for row_slice in slices_by_size(texts, _SLICE):
                languages, scores = zip(
                    *map(classifier.nearest, python_values(texts[row_slice]))
                )
                yield pa.StructArray.from_arrays(
                    [languages, scores], ["lang_pred", "score"]
                )

    prediction_col = unique_column_name(docs, "language")
    return (
        docs.withColumn(
            prediction_col, evaluate_once(identify(F.make_valid_utf8(text)))
        )
        .withColumns(
            {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
        )
        .drop(prediction_col)
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    text: str = "text",
    min_fit: float = 0.4,
) -> DataFrame:
    """Return the unmodified rows whose text contains a letter and matches a known language.

    A text matches if its score is at least `min_fit` times the predicted language's `coverage`.
    Random letters and unrelated languages in the same script reach a ratio of about 0.3.

    If `profiles` is empty, every text that contains a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(F.col(text).rlike(r"\p{L}"))
    nested_df = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    coverage = F.create_map(
        *[F.lit(item) for pair in profiles.coverage.items() for item in pair]
    )
    is_known = (F.col("score") > 0) & (
        F.col("score") >= min_fit * coverage[F.col("lang_pred")]
    )
    return identify_languages(nested_df, profiles).filter(is_known).select("row.*")


class _NgramCounter:
    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.int32)
        self._letter_or_space = np.where(
            np.strings.isalpha(code_points.view("U1")), code_points, _SPACE
        )

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's distinct n-grams in ascending order, along with their counts."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        totals = None
        for chunk in slices_by_count(len(code_points), _SLICE):
            chunk_counts = self._count_starting_in(
                code_points[chunk.start : chunk.stop + 2]
            )
            totals = _merge_counts(totals, chunk_counts)
        return totals

    def _count_starting_in(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        unigrams = self._letter_or_space[code_points].astype(np.int64)
        bigrams = unigrams[:-1] << _CHARACTER_BITS | unigrams[1:]
        trigrams = bigrams[:-1] << _CHARACTER_BITS | unigrams[2:]
        ngrams = np.concatenate(
            [unigrams[:_SLICE], bigrams[:_SLICE], trigrams[unigrams[1:-1] != _SPACE]]
        )
        ngrams, counts = np.unique(ngrams, return_counts=True)
        has_letter = (ngrams != _SPACE) & (ngrams != _SPACE << _CHARACTER_BITS | _SPACE)
        return ngrams[has_letter], counts[has_letter]


class _LanguageClassifier:
    def __init__(self, profiles: LanguageProfiles, text_grams: int):
        self._profiles = profiles
        self._text_grams = text_grams
        self._grams, self._ranks = profiles.rank_table()
        self._counter = _NgramCounter()

    def nearest(self, text: str | None) -> tuple[str, float]:
        ngrams, counts = self._counter.count(text or "")
        if not (len(ngrams) and self._profiles.languages):
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._text_grams]]
        indices = np.searchsorted(self._grams, profile)
        ranks = self._ranks[np.where(self._grams[indices] == profile, indices, -1)]
        max_penalty = self._profiles.size
        rank_diffs = np.minimum(
            np.abs(ranks - np.arange(len(profile))[:, None]), max_penalty
        )
        distances = rank_diffs.sum(axis=0)
        best = distances.argmin()
        return self._profiles.languages[best], 1 - distances[best] / (
            max_penalty * len(profile)
        )


def _merge_counts(
    totals: tuple | None, new_counts: tuple
) -> tuple[np.ndarray, np.ndarray]:
    if totals is None:
        return new_counts
    ngrams, counts = map(np.concatenate, zip(totals, new_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = _NgramCounter()
    for batch in batches:
        totals = {}
        for row_slice in slices_by_size(batch["text"], _SLICE):
            texts_by_language = defaultdict(list)
            for language, text in zip(*map(python_values, batch[row_slice].columns)):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                totals[language] = _merge_counts(
                    totals.get(language), counter.count(" ".join(texts))
                )
        for language, (ngrams, counts) in totals.items():
            if len(ngrams):
                ngrams = np.append(ngrams, _ANY_GRAM)
                counts = np.append(counts, counts.sum())
                languages = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"language": languages, "gram": ngrams, "count": counts}
                )
