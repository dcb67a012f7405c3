"""Statistical tests for whether a token looks like text-encoded random bytes, implemented as Spark expressions.

Each test's null hypothesis is that the token's symbols are independent and uniformly distributed over its alphabet, as
in a generated key. The hypothesis is rejected for words, names, paths and counters.
"""

import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelmill.functions.binding import evaluate_once
from labelmill.llm.arrays import total

#: Each encoding's symbols in value order, smallest alphabet first. The last accepts any mix of base64 and base64url.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
    "mixed_base64": ascii_uppercase + ascii_lowercase + digits + "+/-_",
}
_SYMBOL_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")


def infer_alphabet(token: Column) -> Column:
    """Return the smallest alphabet matching the token. Single-case alphabets require a digit to exclude plain words."""

    def matches_alphabet(alphabet: str) -> Column:
        needs_digit = alphabet.islower() or alphabet.isupper()
        return token.rlike(
            "^" + "(?=.*[0-9])" * needs_digit + f"[{re.escape(alphabet)}]+$"
        )

    return F.coalesce(
        *(
            F.when(matches_alphabet(alphabet), alphabet)
            for alphabet in ALPHABETS.values()
        )
    )


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of p-values with the fields ``symbols``, ``classes``, ``runs`` and ``serial``.

    The token must have at least two symbols. The first two tests are chi-squared tests of uniformity. The second pools
    symbols into digits, uppercase, lowercase and other, which gives it statistical power when the token is much shorter
    than its alphabet.
    """

    def compute_p_values(alphabet: Column) -> Column:
        midpoint = (F.length(alphabet) + 1) / 2
        centered_values = F.transform(
            F.split(token, ""), lambda symbol: F.instr(alphabet, symbol) - midpoint
        )
        return evaluate_once(
            evaluate_once(centered_values, _adjacent_products),
            lambda products: F.struct(
                _symbol_uniformity_p_value(token, alphabet).alias("symbols"),
                _class_uniformity_p_value(token, alphabet).alias("classes"),
                _runs_p_value(products).alias("runs"),
                _serial_correlation_p_value(products, F.length(alphabet)).alias(
                    "serial"
                ),
            ),
        )

    return evaluate_once(infer_alphabet(token), compute_p_values)


def combined_p_value(test_results: Column) -> Column:
    """Combine the p-values from ``run_randomness_tests`` with Simes' method, which allows for positive dependence."""

    def apply_simes(results: Column) -> Column:
        sorted_p_values = F.sort_array(
            F.array(
                results["symbols"],
                results["classes"],
                results["runs"],
                results["serial"],
            )
        )
        return F.array_min(
            F.transform(sorted_p_values, lambda p_value, i: p_value * 4 / (i + 1))
        )

    return evaluate_once(test_results, apply_simes)


def filter_random_tokens(
    tokens: Column, min_length: int, false_discovery_rate: float
) -> Column:
    """Filter an array of structs to those whose ``value`` the tests cannot distinguish from random.

    A discovery is a token classified as ordinary text, so a false discovery is a missed key. The weighted
    Benjamini-Hochberg procedure keeps their expected proportion below ``false_discovery_rate``. Weights are inversely
    proportional to squared token length: longer tokens provide more evidence, so they face a stricter threshold.
    """

    def weighted_p_value(token: Column) -> Column:
        return combined_p_value(run_randomness_tests(token["value"])) * F.pow(
            F.length(token["value"]) / min_length, 2
        )

    def apply_benjamini_hochberg(p_values: Column) -> Column:
        base_alpha = false_discovery_rate / F.size(p_values)
        significant = F.filter(
            F.sort_array(p_values), lambda p_value, i: p_value <= base_alpha * (i + 1)
        )
        cutoff = F.coalesce(F.array_max(significant), F.lit(-1.0))
        return evaluate_once(
            cutoff,
            lambda threshold: F.filter(tokens, lambda _, i: p_values[i] > threshold),
        )

    return evaluate_once(
        F.transform(tokens, weighted_p_value), apply_benjamini_hochberg
    )


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    n, k = F.length(token), F.length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: F.pow(n - F.length(F.replace(token, symbol)), 2),
    )
    return _chi_squared_tail(total(squared_counts, "double") * k / n - n, k - 1)


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    n, k = F.length(token), F.length(alphabet)
    class_sizes = [
        F.regexp_count(alphabet, F.lit(pattern)) for pattern in _SYMBOL_CLASSES
    ]
    observed_counts = [
        F.regexp_count(token, F.lit(pattern)) for pattern in _SYMBOL_CLASSES
    ]
    weighted_sum_of_squares = sum(
        F.pow(count, 2) / F.greatest(size, F.lit(1))
        for count, size in zip(observed_counts, class_sizes)
    )
    return _chi_squared_tail(
        weighted_sum_of_squares * k / n - n, sum(map(F.sign, class_sizes)) - 1
    )


def _adjacent_products(values: Column) -> Column:
    return F.transform(
        F.slice(values, 2, F.size(values)), lambda value, i: value * values[i]
    )


def _runs_p_value(products: Column) -> Column:
    """Return the runs test p-value. Adjacent random symbols cross the alphabet's median with probability 0.5."""
    return (
        _normal_tail(
            F.abs(total(F.transform(products, F.sign), "double"))
            / F.sqrt(F.size(products))
        )
        * 2
    )


def _serial_correlation_p_value(products: Column, k: Column) -> Column:
    variance = (k * k - 1) / 12
    return (
        _normal_tail(
            F.abs(total(products, "double")) / variance / F.sqrt(F.size(products))
        )
        * 2
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared survival function with the Wilson-Hilferty (1931) cube-root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z: Column) -> Column:
    """Approximate the normal survival function with the logistic fit of Bowling et al. (2009); max error 0.00014."""
    return evaluate_once(
        z, lambda value: 1 / (1 + F.exp(1.5976 * value + 0.07056 * F.pow(value, 3)))
    )
