"""Statistical tests for whether a token was drawn at random from an encoding's alphabet.

Each test returns a p-value under randomness, and Fisher's method combines them into one score. The
score is independent of length for random tokens, but grows with length for words, names and paths.
A low score is therefore stronger evidence for a long token. `structure_p_value` turns this into a
test whose null hypothesis is ordinary text, as required to control the false discovery rate.
"""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from statistics import NormalDist
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# Alphabets used to encode keys, ordered from smallest to largest.
ENCODINGS = {
    "decimal": digits,
    "base16": digits + "abcdef",
    "base16-upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36-upper": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64-url": digits + ascii_letters + "-_",
}

_CHAR_CLASSES = ("aeiouAEIOU", ascii_lowercase, ascii_uppercase, digits + "+/-_")
_CLASS_BY_CHAR = {
    symbol: next(
        class_id for class_id, members in enumerate(_CHAR_CLASSES) if symbol in members
    )
    for symbol in "".join(_CHAR_CLASSES)
}
_CLASS_SIZES = {
    alphabet: Counter(map(_CLASS_BY_CHAR.get, alphabet))
    for alphabet in ENCODINGS.values()
}
_NUM_TESTS = 4
# Lower bound on the average score contribution per character of ordinary text.
_TEXT_SCORE_PER_CHARACTER = 1.2
_NON_RANDOM_THRESHOLD = 1e-4
_STANDARD_NORMAL = NormalDist()


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None."""
    return next(
        (name for name, alphabet in ENCODINGS.items() if not token.strip(alphabet)),
        None,
    )


def structure_p_value(token: str) -> float:
    """Return the probability that ordinary text of the same length looks at least this random."""
    encoding = infer_encoding(token)
    if encoding is None or len(token) < 2:
        return 1.0
    tests = (symbol_uniformity, class_uniformity, runs_test, serial_correlation)
    score = -2 * sum(
        math.log(max(test(token, ENCODINGS[encoding]), 1e-300)) for test in tests
    )
    if chi_squared_tail(score, 2 * _NUM_TESTS) < _NON_RANDOM_THRESHOLD:
        return 1.0
    # The square root of a non-central chi-squared variable is roughly normal, with variance <= 1.
    expected = 2 * _NUM_TESTS + _TEXT_SCORE_PER_CHARACTER * len(token)
    return _STANDARD_NORMAL.cdf(math.sqrt(score) - math.sqrt(expected))


def weighted_benjamini_hochberg(
    p_values: Sequence[float], lengths: Sequence[int], fdr: float
) -> list[int]:
    """Return the token indices selected by weighted Benjamini-Hochberg at false discovery rate `fdr`.

    Longer tokens get higher weights because the tests have more power on them.
    """
    weights = [math.log2(1 + length) for length in lengths]
    total_weight = sum(weights)
    ranked = sorted(
        (p_values[idx] * total_weight / weight, idx)
        for idx, weight in enumerate(weights)
    )
    passing_ranks = [
        rank for rank, (scaled_p, _) in enumerate(ranked, 1) if scaled_p <= fdr * rank
    ]
    return sorted(idx for _, idx in ranked[: max(passing_ranks, default=0)])


def symbol_uniformity(token: str, alphabet: str) -> float:
    """Return the chi-squared p-value for all symbols of the alphabet being equally frequent."""
    sum_of_squares = sum(count * count for count in Counter(token).values())
    return chi_squared_tail(
        sum_of_squares * len(alphabet) / len(token) - len(token), len(alphabet) - 1
    )


def class_uniformity(token: str, alphabet: str) -> float:
    """Return the chi-squared p-value for the token's character class frequencies.

    The classes are vowels, lowercase consonants, uppercase consonants and other symbols. This has
    more power than `symbol_uniformity` on short tokens.
    """
    observed = Counter(map(_CLASS_BY_CHAR.get, token))
    class_sizes = _CLASS_SIZES[alphabet]
    expected = {
        class_id: size * len(token) / len(alphabet)
        for class_id, size in class_sizes.items()
    }
    statistic = sum(
        (observed[class_id] - count) ** 2 / count
        for class_id, count in expected.items()
    )
    return chi_squared_tail(statistic, len(class_sizes) - 1)


def runs_test(token: str, alphabet: str) -> float:
    """Return the runs test p-value for transitions between letters of one case and other symbols."""
    group = (
        ascii_lowercase
        if "a" in alphabet
        else ascii_uppercase if "A" in alphabet else "01234"
    )
    p_group = len(set(group).intersection(alphabet)) / len(alphabet)
    n_changes = sum(
        left != right for left, right in pairwise(symbol in group for symbol in token)
    )
    p_change = 2 * p_group * (1 - p_group)
    n_pairs = len(token) - 1
    variance = n_pairs * p_change * (1 - p_change) + (n_pairs - 1) * p_change * (
        1 - 2 * p_change
    )
    return _two_sided_p_value((n_changes - n_pairs * p_change) / math.sqrt(variance))


def serial_correlation(token: str, alphabet: str) -> float:
    """Return the p-value for lag-1 autocorrelation, which detects counters and monotonic runs."""
    mean = (len(alphabet) - 1) / 2
    variance = (len(alphabet) ** 2 - 1) / 12
    centered_values = (alphabet.index(symbol) - mean for symbol in token)
    sum_of_products = sum(left * right for left, right in pairwise(centered_values))
    return _two_sided_p_value(sum_of_products / variance / math.sqrt(len(token) - 1))


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Compute the chi-squared survival function as a finite series for integer degrees of freedom."""
    if statistic <= 0 or dof == 0:
        return 1.0
    half_statistic, parity = statistic / 2, dof % 2
    tail = math.erfc(math.sqrt(half_statistic)) if parity else 0.0
    term = (
        math.exp(-half_statistic)
        * half_statistic ** (parity / 2)
        / math.gamma(parity / 2 + 1)
    )
    for k in range(1, dof // 2 + 1):
        tail += term
        term *= half_statistic / (k + parity / 2)
    return min(tail, 1.0)


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
