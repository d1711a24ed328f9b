"""Finding licenses by ordered signature rules, in column expressions alone.

The keyword prefilter is one set lookup per word. Only where a keyword stands do its few regular
expressions run, and only on the words that follow, so the cost hardly depends on how many rules
there are. Nothing is shuffled.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_union,
    coalesce,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    regexp_count,
    regexp_substr,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ringlake.llm.expressions import (
    let,
    lower_ascii,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from ringlake.llm.license_signatures import SIGNATURES, Signature

MAX_SIGNATURE_WORDS = 40

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_RULES_TYPE = "map<string, array<struct<regex: string, label: string, priority: int, core: boolean>>>"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add to each row the `licenses` that its whole text names or quotes, and a summary of them.

    `licenses` holds `label`, `priority`, `start` and `end`, in words from 0. Of matches with one
    start, the highest priority wins, then the longest, then the first listed. A match also gives
    way to one of higher priority that overlaps it, and to one of equal priority that contains it.

    `core_matches` are all matches of core signatures, suppressed or not. `labels` are the distinct
    labels of both, sorted. `score` is the highest confidence, from 0 to 1; `n_words` the length.

    A null text is empty: no matches and the score 0. Rows are scanned one by one, and columns with
    the names of new ones are replaced.
    """
    by_keyword = defaultdict(list)
    for signature in signatures:
        for keyword in signature.keywords:
            by_keyword[keyword].append(signature._asdict() | {"regex": signature.regex})

    def scan(words: Column) -> Column:
        return let(
            _matches_by_start(words, by_keyword),
            lambda found: _summarize_matches(words, found),
        )

    return with_struct_fields(
        docs, let(split_words(lower_ascii(text_or_empty()), _SEPARATORS), scan)
    )


def _matches_by_start(words: Column, by_keyword: dict[str, list[dict]]) -> Column:
    """For each word at which a signature matches, in order: all that match there."""
    rules = from_json(lit(json.dumps(by_keyword)), _RULES_TYPE)

    def matches_at(start: Column) -> Column:
        def match(rule: Column, listed: Column, following: Column) -> Column:
            length = regexp_count(regexp_substr(following, rule["regex"]), lit("[^ ]+"))
            return struct(
                rule["priority"].alias("priority"),
                (start + length).cast("long").alias("end"),
                (-listed).alias("precedence"),
                start.cast("long").alias("start"),
                rule["label"].alias("label"),
                rule["core"].alias("core"),
            )

        def attempts(following: Column) -> Column:
            return transform(
                rules[words[start]], lambda rule, at: match(rule, at, following)
            )

        following = array_join(F.slice(words, start + 1, MAX_SIGNATURE_WORDS), " ")
        return F.filter(
            let(following, attempts), lambda found: found["end"].isNotNull()
        )

    gated = transform(words, lambda word, at: when(word.isin(*by_keyword), at))
    starts = array_compact(gated)
    return F.filter(transform(starts, matches_at), lambda found: size(found) > 0)


def _drop_suppressed_matches(matches: Column) -> Column:
    """Of ordered matches with distinct starts, those that no stronger one overlaps or contains."""

    def survives(match: Column, at: Column) -> Column:
        def suppresses(rival: Column) -> Column:
            overlaps = (rival["start"] < match["end"]) & (match["start"] < rival["end"])
            contains = (rival["start"] < match["start"]) & (
                match["end"] <= rival["end"]
            )
            lead = rival["priority"] - match["priority"]
            return (overlaps & (lead > 0)) | (contains & (lead == 0))

        first = greatest(at - MAX_SIGNATURE_WORDS, lit(0)) + 1
        return ~exists(F.slice(matches, first, 2 * MAX_SIGNATURE_WORDS + 1), suppresses)

    return F.filter(
        matches, lambda match, at: match["label"].isNotNull() & survives(match, at)
    )


def _summarize_matches(words: Column, matches_by_start: Column) -> Column:
    def shown(matches: Column) -> Column:
        names = ("label", "priority", "start", "end")
        return transform(
            matches, lambda match: struct(*(match[n].alias(n) for n in names))
        )

    def summarise(licenses: Column) -> Column:
        core = shown(F.filter(flatten(matches_by_start), lambda match: match["core"]))
        return struct(
            size(words).cast("long").alias("n_words"),
            licenses.alias("licenses"),
            core.alias("core_matches"),
            sort_array(array_union(licenses["label"], core["label"])).alias("labels"),
            coalesce(array_max(licenses["priority"]) / 100, lit(0.0)).alias("score"),
        )

    strongest = transform(matches_by_start, lambda found: array_max(found))
    return let(shown(let(strongest, _drop_suppressed_matches)), summarise)
