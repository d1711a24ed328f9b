"""Test known secret patterns and randomness checks. All keys and passwords are dummy values."""

from hashlib import sha256
from random import Random

import pytest

from ringlake.llm import queries, randomness
from ringlake.llm.randomness import (
    ENCODINGS,
    chi_squared_tail,
    weighted_benjamini_hochberg,
    structure_p_value,
)
from ringlake.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    make_doc_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def random_string(encoding: str, length: int, seed: int = 0) -> str:
    return "".join(Random(seed).choices(ENCODINGS[encoding], k=length))


HEX = random_string("base16", 40)
KEY = random_string("base62", 40)
ACCESS = "AKIA" + "X" * 16
SECRET_CASES = {
    "😀 Password: hunter22": [("assign", 2, 20)],
    'API_KEY" = "abc/12': [("assign", 0, 18)],
    "token=short": [],
    "token=token: abcdefgh": [],
    "to\N{KELVIN SIGN}en=abcdefgh": [],
    f"x{ACCESS}!": [("access", 1, 21)],
    ACCESS[:-1]: [],
    "0" * 24: [("hex", 0, 24)],
    "0" * 23: [],
    f'secret = "{HEX}"': [("assign", 0, 50), ("hex", 10, 50)],
    f"use {KEY} here": [("random", 4, 44)],
    f"svc_live_{KEY}==": [("random", 0, 51)],
}
NON_RANDOM_STRINGS = [
    "AbstractSingletonProxyFactoryBean",
    "/usr/local/lib/python3/site-packages",
    "ghijklmnopqrstuvwxyz0123456789",
    "20240101120000000001",
    "my-blog-post-about-2024-trends",
    "Donaudampfschifffahrtsgesellschaft",
    "Xy7Xy7Xy7Xy7Xy7Xy7Xy7Xy7Xy7Xy7",
]


def test_detects_each_secret_type_with_code_point_offsets(spark):
    rows = scan_secrets(table(spark, make_doc_rows(SECRET_CASES))).collect()
    assert {row.text: list(map(tuple, row.secrets)) for row in rows} == SECRET_CASES


def test_redacts_secrets_and_preserves_other_text(spark):
    long_text = generate_text(Random(1), 200_000)
    texts = [*EDGE_CASE_TEXTS[:-1], " ".join(NON_RANDOM_STRINGS)]
    rows = [*make_doc_rows(texts), *[(None, f"{long_text} token={HEX} and {KEY}.")] * 2]
    scanned = scan_secrets(
        with_conflicting_columns(table(spark, rows), "secrets", "redacted_text")
    )
    expected = [
        *make_doc_rows(texts),
        *[(None, f"{long_text} [REDACTED] and [REDACTED].")] * 2,
    ]
    assert sorted_tuples(
        scanned.select("doc_id", "redacted_text").collect()
    ) == sorted_tuples(expected)
    assert scan_secrets(table(spark, [])).collect() == []


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_token_recall_increases_with_length(encoding):
    def compute_recall(length: int) -> float:
        tokens = (random_string(encoding, length, seed) for seed in range(400))
        return sum(structure_p_value(token) < 0.02 for token in tokens) / 400

    assert 0.8 < compute_recall(20) < compute_recall(40)
    assert compute_recall(40) > 0.98
    assert randomness.infer_encoding(random_string(encoding, 2000)) == encoding


@pytest.mark.parametrize(
    ("test", "flawed"),
    [
        (randomness.symbol_uniformity, "0f" * 32),
        (randomness.class_uniformity, "aebd" * 16),
        (randomness.runs_test, "0123456789" * 4 + "abcdef" * 4),
        (randomness.serial_correlation, "0123456789abcdeffedcba9876543210" * 2),
    ],
)
def test_randomness_checks_are_calibrated_and_reject_non_random_input(test, flawed):
    tokens = (random_string("base16", 64, seed) for seed in range(2000))
    false_positives = sum(test(token, ENCODINGS["base16"]) < 0.05 for token in tokens)
    assert 50 < false_positives < 150
    assert test(flawed, ENCODINGS["base16"]) < 1e-6


def test_chi_squared_tail_matches_tabulated_critical_values():
    for dof, critical_value in {
        1: 3.841,
        2: 5.991,
        3: 7.815,
        8: 15.507,
        63: 82.529,
    }.items():
        assert chi_squared_tail(critical_value, dof) == pytest.approx(0.05, abs=1e-4)


def test_benjamini_hochberg_depends_on_all_p_values_and_token_lengths():
    assert weighted_benjamini_hochberg([0.04], [20], 0.05) == [0]
    assert weighted_benjamini_hochberg([0.04, 0.9, 0.9], [20] * 3, 0.05) == []
    assert weighted_benjamini_hochberg([0.04, 0.045, 0.03], [20] * 3, 0.05) == [0, 1, 2]
    assert weighted_benjamini_hochberg([0.03, 0.9], [200, 20], 0.05) == [0]
    assert weighted_benjamini_hochberg([0.03, 0.9], [20, 200], 0.05) == []


def test_query_reports_pattern_matches_separately_from_all_spans(spark, tmp_path):
    docs = table(spark, make_doc_rows([f"{KEY} token:{HEX}", None]))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pattern_spans = "assign:41:87,hex:47:87"
    assert sorted_tuples(queries.secret_scan(spark, str(tmp_path)).collect()) == [
        (
            0,
            1,
            0,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            f"random:0:40,{pattern_spans}",
        ),
        (1, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]
