"""Secret detection and redaction using known patterns and token randomness tests."""

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from ringlake.llm.randomness import weighted_benjamini_hochberg, structure_p_value
from ringlake.llm.texts import annotate

RANDOM_KIND = "random"

# Kind -> (pattern, minimum length of its last capture group, or of the whole match if it has none).
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 24),
}

_SECRET_KINDS = [*SECRET_PATTERNS, RANDOM_KIND]
# Token prefixes such as `svc_live_` are not random, so they are excluded from the tests.
_TOKEN_PREFIX = re.compile("(?:[a-z]{2,8}[_-]){1,3}")
_FINDINGS_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long>>, redacted_text string"
)


class Secret(NamedTuple):
    """A detected secret. Offsets are zero-based code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def scan_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.02,
    min_length: int = 20,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Add `secrets` (sorted by start offset, then kind) and `redacted_text` to each row.

    Credential assignments, access key ids and long hex strings are always reported and may overlap.
    Any other token of at least `min_length` characters is reported as `random` if it passes the
    tests in `randomness`, with the false discovery rate controlled per document.

    Null text has no secrets and stays null. Rows are scanned independently, without a shuffle.
    Existing columns with output names are overwritten.
    """
    scan = partial(_scan_batch, false_discovery_rate, min_length, placeholder)
    scanned = annotate(docs, "text", scan, _FINDINGS_SCHEMA)
    return scanned.withColumn("redacted_text", coalesce("redacted_text", "text"))


def _scan_batch(
    rate: float, min_length: int, placeholder: str, texts: pa.Array
) -> list[list]:
    """Return findings and redacted texts, using None for unchanged texts to avoid resending them."""
    findings, redacted = [], []
    for text in (raw.decode(errors="replace") for raw in texts.to_pylist()):
        pattern_matches = list(_match_secret_patterns(text))
        secrets = [
            *pattern_matches,
            *_exclude_covered_secrets(
                _find_random_tokens(text, rate, min_length),
                _merge_spans(pattern_matches),
            ),
        ]
        findings.append(
            sorted(
                secrets,
                key=lambda secret: (secret.start, _SECRET_KINDS.index(secret.kind)),
            )
        )
        boundaries = [
            0,
            *(bound for span in _merge_spans(secrets) for bound in span),
            len(text),
        ]
        clean_segments = (
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        redacted.append(placeholder.join(clean_segments) if secrets else None)
    return [findings, redacted]


def _match_secret_patterns(text: str) -> Iterator[Secret]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= min_length:
                yield Secret(kind, *match.span())


def _find_random_tokens(text: str, rate: float, min_length: int) -> list[Secret]:
    matches = list(re.finditer(f"([A-Za-z0-9+/_-]{{{min_length},}})={{0,2}}", text))
    tokens = [_strip_token_prefix(match[1], min_length) for match in matches]
    selected_indices = weighted_benjamini_hochberg(
        list(map(structure_p_value, tokens)), list(map(len, tokens)), rate
    )
    return [Secret(RANDOM_KIND, *matches[idx].span()) for idx in selected_indices]


def _strip_token_prefix(token: str, min_length: int) -> str:
    prefix = _TOKEN_PREFIX.match(token)
    return (
        token[prefix.end() :]
        if prefix and len(token) - prefix.end() >= min_length
        else token
    )


def _merge_spans(secrets: list[Secret]) -> list[list[int]]:
    """Merge overlapping or adjacent findings into sorted, disjoint spans."""
    spans: list[list[int]] = []
    for _, start, end in sorted(secrets, key=lambda secret: secret.start):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return spans


def _exclude_covered_secrets(
    secrets: list[Secret], spans: list[list[int]]
) -> Iterator[Secret]:
    for secret in secrets:
        insertion_idx = bisect_right(spans, secret.start, key=lambda span: span[0])
        if not insertion_idx or spans[insertion_idx - 1][1] < secret.end:
            yield secret
