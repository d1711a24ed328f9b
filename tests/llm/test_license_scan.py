"""Test the keyword-prefiltered license scan against matching every signature at every word."""

import re
from random import Random

import pytest

from ringlake.llm import queries
from ringlake.llm.license_scan import MAX_SIGNATURE_WORDS, scan_licenses
from ringlake.llm.license_signatures import SIGNATURES, Signature
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    make_doc_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "GNU Lesser General Public Licence": ["lgpl"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "CC BY-NC-SA": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa-4.0"],
    "Released under the MIT License or GPLv3.": ["mit", "gpl-3.0"],
    "It is not licensed under the MIT License.": [],
    "Copyright (c) 2021 Nobody. Tous droits réservés.": [
        "copyright",
        "all-rights-reserved",
    ],
    "Licensed under the Example Terms.": ["unknown-license"],
    "The origin of this software must not be misrepresented;": ["zlib"],
    "Er kam mit Apache 2.0.1 und submit licenses": [],
}


def brute_force(text: str | None) -> list[tuple]:
    lowered = (text or "").encode().lower().decode()
    words, best_matches = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered), []
    for start in range(len(words)):
        matches = [
            (
                signature.priority,
                start + len(match[0].split(" ")),
                -index,
                start,
                signature.label,
            )
            for index, signature in enumerate(SIGNATURES)
            if (match := re.match(signature.regex, " ".join(words[start:]), re.ASCII))
        ]
        best_matches += [max(matches)] if matches else []
    return [
        (label, priority, start, end)
        for priority, end, _, start, label in best_matches
        if label
        and not any(
            (other_priority > priority and other_start < end and start < other_end)
            or (other_priority == priority and other_start < start and end <= other_end)
            for other_priority, other_end, _, other_start, _ in best_matches
        )
    ]


def test_highest_priority_signature_labels_each_notice(spark):
    rows = scan_licenses(table(spark, make_doc_rows(NOTICES))).collect()
    assert {
        row.text: [match.label for match in row.licenses] for row in rows
    } == NOTICES


def test_keyword_prefilter_preserves_all_matches(spark):
    rng = Random(6)
    phrases = [
        re.sub(r"\([^()]*\)\?|[V?]", "", signature.pattern) for signature in SIGNATURES
    ]
    parts = [
        *NOTICES,
        *(phrase for phrase in phrases if "(" not in phrase),
        "not",
        "unlike",
        "2.0",
    ]
    texts = [" ".join(rng.choices(parts, k=4)) for _ in range(120)]
    rows = [
        *make_doc_rows([*texts, *EDGE_CASE_TEXTS]),
        (None, texts[0]),
        (None, texts[0]),
    ]
    scanned = scan_licenses(
        with_conflicting_columns(table(spark, rows), "labels", "score")
    ).collect()
    actual = [(row.doc_id, list(map(tuple, row.licenses))) for row in scanned]
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, brute_force(text)) for doc_id, text in rows
    )
    assert scan_licenses(table(spark, [])).collect() == []


def test_signatures_have_keywords_and_fit_word_limit():
    assert len({signature.regex for signature in SIGNATURES}) == len(SIGNATURES) > 250
    for signature in SIGNATURES:
        assert signature.keywords and signature.regex.count(" ") < MAX_SIGNATURE_WORDS
    with pytest.raises(ValueError, match="keyword"):
        assert Signature("any", r"\S+ license", 50).keywords


def test_query_counts_all_core_phrase_occurrences(spark, tmp_path):
    long_text = f"{generate_text(Random(7), 100_000)} {'CC-BY ' * 3_000}"
    texts = [
        "MIT licence",
        "not licensed under the MIT\nLicense; CC BY-SA",
        long_text,
        None,
    ]
    table(spark, make_doc_rows(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted_tuples(queries.license_scan(spark, str(tmp_path)).collect()) == [
        (0, 2, 0, None, None, "", "mit", 0.7),
        (1, 9, 2, 4, 6, "cc-by,mit", "cc-by,cc-by-sa,mit", 0.7),
        (2, 106_000, 3_000, 100_000, 105_998, "cc-by", "cc-by", 0.7),
        (3, 0, 0, None, None, "", "", 0.0),
    ]
