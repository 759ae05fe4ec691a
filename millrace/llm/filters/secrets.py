"""Detect and redact credentials in text using built-in Spark functions, without a shuffle.

Three regex patterns detect secrets with a recognizable format. Any other long token is treated as
a secret unless the tests in `randomness` show that it is not random.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import evaluate_once
from millrace.llm.common.expressions import let, running_totals, find_uncovered_spans
from millrace.llm.filters.randomness import (
    benjamini_hochberg_threshold,
    randomness_p_value,
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
FALSE_DISCOVERY_RATE = 0.02
MIN_TOKEN_LENGTH = 20

_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]+"
_MIN_VALUE_LENGTH = 8
_ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
_HEX = r"[0-9a-f]{32,}"
_TOKEN_CHARACTER = r"[A-Za-z0-9+/_-]"
_BASE64 = rf"[A-Za-z0-9+/]{{{MIN_TOKEN_LENGTH},}}+"
_BASE64URL = rf"[A-Za-z0-9_-]{{{MIN_TOKEN_LENGTH},}}+"
_PATH_PREFIX = r"(?:[a-z]{2,}+|v[0-9]++)/"
# No encoding mixes base64 and base64url punctuation, but a path containing a key can. For such
# tokens, match the base64 runs and exclude any leading directory names.
_TOKEN = (
    rf"(?<![A-Za-z0-9])(?:(?<![+/_-])(?:{_BASE64}|{_BASE64URL})(?!{_TOKEN_CHARACTER})"
    rf"|(?!{_PATH_PREFIX}){_BASE64})"
)
# Ordinary words in a path can mask an embedded key, so long segments are also tested separately.
_SEGMENT = rf"(?<![A-Za-z0-9_-])(?:(?<=[+/]){_BASE64URL}|{_BASE64URL}(?=[+/]))"


def find_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    output: str = "secrets",
    rate: float = FALSE_DISCOVERY_RATE,
    with_names: bool = False,
) -> DataFrame:
    """Add an `output` column with the `(kind, start, end)` span of every secret in the full text.

    Offsets are zero-based code point positions, and `end` is exclusive. Spans are sorted by start
    and then by kind; spans of different kinds may overlap.

    - `assign`: a value of 8 or more characters assigned to a password, secret, token or API key.
      If `with_names` is set, the span starts at the name instead of the value.
    - `access`: a cloud access key, `AKIA` followed by 12 or more uppercase letters or digits.
    - `hex`: 32 or more lowercase hexadecimal digits.
    - `random`: any other token, or path or URL segment, of 20 or more characters that passes the
      randomness tests. Overlapping matches are merged into one span.

    `rate` is the per-document false discovery rate: the maximum expected fraction of tokens
    dismissed as non-random that are actually random. Null and empty texts have no spans. Rows are
    scanned independently, and an existing `output` column is overwritten.
    """
    return docs.withColumn(
        output, evaluate_once(_find_secret_spans(F.col(text), rate, with_names))
    )


def redact_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    placeholder: str = "[REDACTED]",
    rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each contiguous run of secrets with `placeholder`, preserving all rows and nulls."""
    text_col = F.col(text)

    def redact(spans: Column) -> Column:
        gaps = find_uncovered_spans(spans["start"], spans["end"], F.length(text_col))
        return F.when(F.size(spans) == 0, text_col).otherwise(
            _join_substrings(text_col, gaps, placeholder)
        )

    return docs.withColumn(
        text, evaluate_once(let(_find_secret_spans(text_col, rate), redact))
    )


def _join_substrings(text: Column, spans: Column, separator: str) -> Column:
    """Join the substrings at `spans`, slicing in UTF-32 to avoid a linear scan for each offset."""

    def slice_and_join(utf32_text: Column) -> Column:
        def slice_span(span: Column) -> Column:
            start, end = 4 * span["start"], 4 * span["end"]
            return F.substring(utf32_text, start + 1, end - start).cast("string")

        utf32_separator = F.encode(F.lit(separator), "UTF-32").cast("string")
        return F.call_function(
            "array_join", F.transform(spans, slice_span), utf32_separator
        ).cast("binary")

    # Decoding strips one byte order mark, so prepend one to preserve any BOM in the original text.
    return F.decode(
        F.concat(F.lit(BOM_UTF32_BE), let(F.encode(text, "UTF-32"), slice_and_join)),
        "UTF-32",
    )


def _find_secret_spans(text: Column, rate: float, with_names: bool = False) -> Column:
    def to_output_span(span: Column) -> Column:
        kind = F.get(F.lit(list(KINDS)), span["kind"])
        return F.struct(
            kind.alias("kind"), span["first"].alias("start"), span["end"].alias("end")
        )

    def add_random_spans(span_arrays: Column) -> Column:
        spans = span_arrays[0]
        random_spans = span_arrays[1]
        already_matched = F.transform(
            spans, lambda s: _make_span("random", s["start"], s["end"])
        )
        return F.concat(spans, F.array_except(random_spans, already_matched))

    pattern_spans = F.concat(
        _find_assigned_values(text, with_names),
        _find_regex_matches(
            text, _ACCESS_KEY, lambda match, end: _match_to_span("access", match, end)
        ),
        _find_regex_matches(
            text, _HEX, lambda match, end: _match_to_span("hex", match, end)
        ),
    )
    # Bind both in one array, because Spark's analyzer only resolves lambdas to a limited depth.
    span_arrays = F.array(pattern_spans, _find_random_tokens(text, rate))
    return F.transform(F.sort_array(let(span_arrays, add_random_spans)), to_output_span)


def _find_assigned_values(text: Column, with_names: bool) -> Column:
    """Return the spans of values assigned to credential names.

    Values that are too short are dropped after matching, so no assignment can start inside them.
    """

    def to_value_span(match: Column, end: Column) -> Column:
        start = end - F.length(F.regexp_extract(match, f"{_NAME}({_VALUE})", 1))
        return _make_span(
            "assign", start, end, first=end - F.length(match) if with_names else None
        )

    spans = _find_regex_matches(text, _NAME + _VALUE, to_value_span)
    return F.filter(
        spans, lambda span: span["end"] - span["start"] >= _MIN_VALUE_LENGTH
    )


def _find_random_tokens(text: Column, rate: float) -> Column:
    """Return the spans of tokens not rejected as non-random at the given false discovery rate.

    The tests have more power on long tokens, so long words fail by a wide margin. P-values are
    therefore scaled by token length, which allocates more of the error budget to short tokens.
    """

    def to_candidate(token: Column, end: Column) -> Column:
        return F.struct(token.alias("token"), end.alias("end"))

    def score_candidate(candidate: Column) -> Column:
        token, end = candidate["token"], candidate["end"]
        weighted_p = randomness_p_value(token) * F.length(token) / MIN_TOKEN_LENGTH
        return F.struct(
            weighted_p.alias("p"), _match_to_span("random", token, end).alias("span")
        )

    def select_random_spans(tokens: Column) -> Column:
        threshold = benjamini_hochberg_threshold(tokens["p"], rate)
        return let(
            threshold, lambda cutoff: F.filter(tokens, lambda t: t["p"] > cutoff)
        )["span"]

    candidates = F.concat(
        _find_regex_matches(text, _TOKEN, to_candidate),
        _find_regex_matches(text, _SEGMENT, to_candidate),
    )
    return let(
        let(F.transform(candidates, score_candidate), select_random_spans), _merged
    )


def _merged(spans: Column) -> Column:
    """Merge each group of overlapping spans into a single `random` span."""

    def invert_gaps(gaps: Column) -> Column:
        next_gaps = F.slice(gaps, 2, F.size(gaps))
        return F.transform(
            next_gaps, lambda gap, i: _make_span("random", gaps[i]["end"], gap["start"])
        )

    merged_spans = let(
        find_uncovered_spans(spans["start"], spans["end"], F.array_max(spans["end"])),
        invert_gaps,
    )
    return F.when(F.size(spans) > 1, merged_spans).otherwise(spans)


def _find_regex_matches(
    text: Column, pattern: str, map_match: Callable[[Column, Column], Column]
) -> Column:
    """Apply `map_match(match, end)` to each non-overlapping match, from left to right.

    Spark does not expose match offsets, so they are derived from the cumulative lengths of the
    matches and the gaps between them.
    """

    def map_with_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running_totals(
            F.zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, map_match)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), map_with_offsets)


def _match_to_span(kind: str, match: Column, end: Column) -> Column:
    return _make_span(kind, end - F.length(match), end)


def _make_span(
    kind: str, start: Column, end: Column, first: Column | None = None
) -> Column:
    """Build a span struct from `start` to `end`. If given, `first` overrides the reported start."""
    first = start if first is None else first
    sort_keys = first.alias("first"), F.lit(KINDS.index(kind)).alias("kind")
    return F.struct(*sort_keys, start.alias("start"), end.alias("end"))
