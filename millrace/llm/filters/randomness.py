"""Column expressions that test whether a token was drawn at random from its encoding's alphabet.

Implements the frequency, runs and serial correlation tests from Knuth, "The Art of Computer
Programming", volume 2, section 3.3. Each test returns a log p-value: the log probability that a
truly random token would deviate at least as much from the expected result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm.common.expressions import let

_BASE62 = digits + ascii_uppercase + ascii_lowercase
# Alphabets used to encode keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper-case hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper-case base36": digits + ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "_-",
}
_CHARACTER_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "+/_-")


def infer_alphabet(token: Column) -> Column:
    """Return the smallest alphabet containing all of the token's characters, or null if none does.

    Single-case alphabets only match tokens with a digit; otherwise any ordinary word would match.
    """
    candidates = []
    for alphabet in ENCODINGS.values():
        digit_lookahead = "" if alphabet.startswith(_BASE62) else "(?=.*[0-9])"
        candidates.append(
            F.when(token.rlike(f"^{digit_lookahead}[{alphabet}]++$"), alphabet)
        )
    return F.coalesce(*candidates)


def randomness_p_value(token: Column) -> Column:
    """Combine all randomness tests into a single p-value using Fisher's method.

    The token must have at least four characters. The result is near 0 for words, names and
    counters, and exactly 0 if the token matches no known encoding.
    """

    def sum_log_p_values(alphabet: Column) -> Column:
        values = F.transform(
            F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - 1.0
        )
        alphabet_size = F.length(alphabet)

        def run_symbol_tests(v: Column) -> Column:
            return (
                _symbol_frequency_test(v, alphabet_size)
                + _runs_test(v, alphabet_size)
                + _serial_test(v)
            )

        return _class_frequency_test(token, alphabet) + let(values, run_symbol_tests)

    def fisher_p_value(x: Column) -> Column:
        """Return the chi-squared upper tail at `2x`, with 8 degrees of freedom (2 per test)."""
        return F.exp(-x) * (1 + x + x**2 / 2 + x**3 / 6)

    return let(
        infer_alphabet(token),
        lambda alphabet: F.when(alphabet.isNull(), 0.0).otherwise(
            let(-sum_log_p_values(alphabet), fisher_p_value)
        ),
    )


def benjamini_hochberg_threshold(p_values: Column, rate: float) -> Column:
    """Return the largest p-value rejected by the Benjamini-Hochberg procedure, or -1 if none is."""

    def find_threshold(sorted_p: Column) -> Column:
        rejected = F.filter(
            sorted_p, lambda p, i: p <= rate * (i + 1) / F.size(sorted_p)
        )
        return F.coalesce(F.array_max(rejected), F.lit(-1.0))

    return let(F.sort_array(p_values), find_threshold)


def _symbol_frequency_test(values: Column, alphabet_size: Column) -> Column:
    """Run a chi-squared test of the symbol counts against a uniform distribution."""
    expected = F.size(values) / alphabet_size
    counts = F.transform(
        F.array_distinct(values),
        lambda symbol: F.size(F.filter(values, lambda v: v == symbol)),
    )
    statistic = _array_sum(
        F.transform(counts, lambda count: count**2)
    ) / expected - F.size(values)
    return _log_chi_squared_tail(statistic, alphabet_size - 1)


def _class_frequency_test(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on the digit, uppercase, lowercase and punctuation counts.

    This test can reject even short tokens.
    """

    def class_fraction(text: Column, char_class: Column) -> Column:
        other_chars = F.call_function("translate", text, char_class, F.lit(""))
        return 1 - F.length(other_chars) / F.length(text)

    def chi_squared_term(char_class: Column) -> Column:
        return let(
            class_fraction(alphabet, char_class),
            lambda expected: (class_fraction(token, char_class) - expected) ** 2
            / expected,
        )

    def log_p_value(classes: Column) -> Column:
        statistic = F.length(token) * _array_sum(F.transform(classes, chi_squared_term))
        return _log_chi_squared_tail(statistic, F.size(classes) - 1)

    return let(
        F.filter(
            F.lit(list(_CHARACTER_CLASSES)), lambda c: class_fraction(alphabet, c) > 0
        ),
        log_p_value,
    )


def _runs_test(values: Column, alphabet_size: Column) -> Column:
    """Test the number of runs of symbols from the same half of the alphabet.

    Under the null hypothesis, each step ends a run with probability 0.5.
    """
    num_steps = F.size(values) - 1
    run_ends = F.filter(
        values,
        lambda v, i: (v < alphabet_size / 2)
        != (F.get(values, i + 1) < alphabet_size / 2),
    )
    return _log_two_sided_tail((2 * F.size(run_ends) - num_steps) / F.sqrt(num_steps))


def _serial_test(values: Column) -> Column:
    """Test the lag-1 serial correlation, wrapping around from the last symbol to the first."""
    n = F.size(values).cast("double")
    sum_products = _array_sum(
        F.transform(values, lambda v, i: v * F.get(values, (i + 1) % F.size(values)))
    )
    sum_squares = _array_sum(F.transform(values, lambda v: v * v))
    correlation = let(
        _array_sum(values) ** 2,
        lambda squared_sum: F.try_divide(
            n * sum_products - squared_sum, n * sum_squares - squared_sum
        ),
    )
    stddev = F.sqrt(n * (n - 3) / (n + 1)) / (n - 1)
    return _log_two_sided_tail(
        (F.coalesce(correlation, F.lit(1.0)) + 1 / (n - 1)) / stddev
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _log_two_sided_tail(z: Column) -> Column:
    """Return the log two-sided normal tail probability, using Lin's approximation (1989)."""
    return let(F.abs(z), lambda abs_z: -0.717 * abs_z - 0.416 * abs_z**2)


def _log_chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the log chi-squared upper tail, using the Wilson-Hilferty normal approximation."""

    def log_upper_tail(z: Column) -> Column:
        log_one_sided = _log_two_sided_tail(z) - F.ln(F.lit(2.0))
        return F.when(z >= 0, log_one_sided).otherwise(F.log1p(-F.exp(log_one_sided)))

    variance = 2 / (9 * dof)
    return let(
        (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance), log_upper_tail
    )
