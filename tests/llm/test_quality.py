"""Test quality metrics against brute-force counts, and line rules on examples and labelled data."""

import re
from collections import Counter
from random import Random

from ringlake.llm import queries
from ringlake.llm.quality import assess_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    make_doc_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
BODY = generate_text(Random(0), 80)
LINES = {
    "Home | News | Sport | Contact": "navigation",
    "Shop > Garden > Tools.": "navigation",
    "Read more...": "navigation",
    "This site uses cookies to work well.": "boilerplate",
    "© 2024 Nobody. All rights reserved.": "boilerplate",
    "WIN!! BIG!! NOW!!": "excess_punctuation",
    "cheap$$$ pills### here.": "excess_punctuation",
    "Posted in gardening": "missing_punctuation",
    "tag " * 20: "missing_punctuation",
    'She said, "It is fine."': None,
    "これは文です。": None,
    "A paragraph may be cut off. It then ends in the middle of one of its own": None,
}


def brute_force(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = Random(1)
    parts = ["a", "b", "A", "<é>", " ", " ", "\n", "\n", "\r", "\t", "\xa0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x y\n" * 30_000,
        *(generate_text(rng, n_words) for n_words in (49, 50, 60_000)),
    ]
    rows = [*make_doc_rows(texts), (None, BODY), (None, BODY)]
    docs = with_conflicting_columns(table(spark, rows), "kept", "n_words", "clean_text")
    expected = [(doc_id, *brute_force(text)) for doc_id, text in rows]
    metrics = assess_quality(docs).select("doc_id", *METRIC_COLUMNS)
    assert sorted_tuples(metrics.collect()) == sorted_tuples(expected)


def test_each_rule_removes_only_matching_lines(spark):
    docs = table(spark, make_doc_rows(f"{line}\n\n{BODY}" for line in LINES))
    for row, (line, rule) in zip(
        assess_quality(docs).orderBy("doc_id").collect(), LINES.items()
    ):
        assert row.broken_rules == ([rule] if rule else []), line
        assert row.clean_text == (f"\n{BODY}" if rule else row.text)
        assert row.kept


def test_rejects_heavily_filtered_and_empty_documents(spark):
    menu = " | ".join(generate_text(Random(2), 120).split())
    docs = table(
        spark, make_doc_rows([f"{BODY}\nSo.\nSo.", f"{BODY}\n{menu}", None, ""])
    )
    rows = assess_quality(docs).orderBy("doc_id").collect()
    assert [(row.base_failed, row.kept) for row in rows[:2]] == [
        (False, True),
        (False, False),
    ]
    assert rows[0].clean_text == f"{BODY}\nSo."
    assert [(row.kept, row.lost_share, row.clean_text) for row in rows[2:]] == [
        (False, 0, "")
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(table(spark, [])).collect() == []


def test_quality_predictions_match_labels(spark, samples):
    data_dir = samples / "sf0.01"
    predictions = queries.quality_rules(spark, str(data_dir)).filter("NOT base_failed")
    rows = predictions.join(
        spark.read.parquet(str(data_dir / "labels.parquet")), "doc_id"
    ).collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.99 * len(rows) > 0
