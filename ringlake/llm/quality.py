"""Line-level quality filtering: drop lines that fail a rule, then documents that lose too much text.

All logic uses per-row column expressions, so there are no shuffles or Python UDFs.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ringlake.llm.expressions import (
    let,
    total,
    text_or_empty,
    with_struct_fields,
    split_words,
)

LineRule = Callable[[Column, Column], Column]

_SPACE = r"[\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"
_SENTENCE_MARK = "[.!?…。！？؟।]"
_TERMINAL_PUNCTUATION = rf"(?:{_SENTENCE_MARK}|[:;\"”»])[\"'”’»)\]]?\s*$"
_SEPARATOR = r"\s(?:[|•·»›>/]|::|->)\s"
_MENU_ENTRY = (
    r"(?i)^\W*+(?:home|menu|search|share(?: this)?|log ?(?:in|out)|sign (?:in|out|up)|contact us"
    r"|about us|(?:next|previous)(?: page| post| article)?|(?:read|learn|show|load) more"
    r"|back to top|skip to (?:main )?content|page \d+(?: of \d+)?)\W*+$"
)
_NOTICE = (
    r"(?i)all rights reserved|^\s*(?:©|copyright (?:©|\(c\)|\d))|privacy policy"
    r"|terms (?:of (?:use|service)|and conditions)|(?:uses?|accept(?: all)?) cookies"
    r"|cookie (?:policy|settings)|(?:enable|requires) javascript|our newsletter|click here"
    r"|follow us on|^\s*(?:advertisement|powered by)\b|lorem ipsum"
)
_FRAGMENT_WORDS = 12
_NOTICE_WORDS = 30
_REPEAT_WINDOW = 3


def _count_matches(line: Column, pattern: str) -> Column:
    return regexp_count(line, lit(pattern))


def _is_navigation(line: Column, n_words: Column) -> Column:
    """Match menus and breadcrumbs (a separator every few words), or a single menu entry."""
    is_breadcrumb = _count_matches(line, _SEPARATOR) >= greatest(n_words / 6, lit(1))
    return is_breadcrumb | line.rlike(_MENU_ENTRY)


def _is_boilerplate(line: Column, n_words: Column) -> Column:
    """Match short legal, cookie or subscription notices, but not paragraphs on those topics."""
    return (n_words <= _NOTICE_WORDS) & line.rlike(_NOTICE)


def _has_excess_punctuation(line: Column, n_words: Column) -> Column:
    """Match lines with more than one run of symbols or of `!` and `?` per three words."""
    return 3 * _count_matches(line, f"{_SYMBOL}{{2,}}|[!?]{{2,}}") > n_words


def _lacks_punctuation(line: Column, n_words: Column) -> Column:
    """Match unterminated lines that are short or contain no sentence, but not truncated paragraphs."""
    return ((n_words <= _FRAGMENT_WORDS) | ~line.rlike(_SENTENCE_MARK)) & ~line.rlike(
        _TERMINAL_PUNCTUATION
    )


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": _is_navigation,
    "boilerplate": _is_boilerplate,
    "excess_punctuation": _has_excess_punctuation,
    "missing_punctuation": _lacks_punctuation,
}


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_loss: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the cleaned text, a `kept` flag and quality metrics to each row.

    A non-blank line is removed if it duplicates an earlier line or violates one of the `rules`,
    which take the line and its word count. `clean_text` holds the remaining lines, `broken_rules`
    lists the violations, and `lost_share` is the fraction of word characters removed.

    Metrics are computed on the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`
    and `n_repeat_words` (words covered by repeated trigrams). `base_failed` flags text that is too
    short or too repetitive. Any other document is kept if `lost_share` is at most `max_loss`.

    Null text is treated as empty: its metrics are 0 and `kept` is false. Rows are evaluated
    independently, regardless of other columns. Existing columns with output names are overwritten.
    """

    def build_result(lines: Column, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        base_failed = (n_words < min_words) | (
            100 * metrics["n_repeat_words"] > max_repeat_percent * n_words
        )
        loss = coalesce(
            try_divide(metrics["lost_chars"], metrics["word_chars"]), lit(0.0)
        )
        valid_lines = F.filter(lines, lambda line: line["broken"].isNull())
        metric_names = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return struct(
            *(metrics[name].alias(name) for name in metric_names),
            base_failed.alias("base_failed"),
            (~base_failed & (loss <= max_loss)).alias("kept"),
            loss.alias("lost_share"),
            sort_array(array_distinct(array_compact(lines["broken"]))).alias(
                "broken_rules"
            ),
            array_join(valid_lines["text"], "\n").alias("clean_text"),
        )

    def assess(lines: Column) -> Column:
        return let(
            _measures(text_or_empty(), lines),
            lambda metrics: build_result(lines, metrics),
        )

    return with_struct_fields(
        docs, let(_apply_line_rules(text_or_empty(), rules), assess)
    )


def _apply_line_rules(text: Column, rules: Mapping[str, LineRule]) -> Column:
    """Return each line's `text`, `words` and first violated rule (`broken`, null if none)."""

    def evaluate_line(line: Column, words: Column) -> Column:
        violation = when(size(words) == 0, None).when(line["repeated"], "repeated")
        for name, rule in rules.items():
            violation = violation.when(rule(line["text"], size(words)), name)
        return struct(
            line["text"].alias("text"), words.alias("words"), violation.alias("broken")
        )

    return transform(
        _flag_duplicate_lines(split(text, "\n")),
        lambda line: let(
            split_words(line["text"], _SPACE), lambda words: evaluate_line(line, words)
        ),
    )


def _flag_duplicate_lines(lines: Column) -> Column:
    """Flag lines that duplicate an earlier line. Sorting avoids comparing all pairs."""
    indexed_lines = transform(
        lines, lambda line, idx: struct(line.alias("text"), idx.alias("at"))
    )

    def flag_duplicates(sorted_lines: Column) -> Column:
        return transform(
            sorted_lines,
            lambda line, idx: struct(
                line["at"].alias("at"),
                line["text"].alias("text"),
                line["text"]
                .eqNullSafe(get(sorted_lines, idx - 1)["text"])
                .alias("repeated"),
            ),
        )

    return sort_array(let(sort_array(indexed_lines), flag_duplicates))


def _measures(text: Column, lines: Column) -> Column:
    def count_word_chars(selected_lines: Column) -> Column:
        return total(selected_lines, lambda line: length(array_join(line["words"], "")))

    duplicate_lines = F.filter(lines, lambda line: line["broken"] == "repeated")
    return struct(
        total(lines, lambda line: size(line["words"])).alias("n_words"),
        count_word_chars(lines).alias("word_chars"),
        count_word_chars(
            F.filter(lines, lambda line: line["broken"].isNotNull())
        ).alias("lost_chars"),
        _count_matches(text, _SYMBOL).cast("long").alias("n_symbols"),
        size(duplicate_lines).cast("long").alias("n_dup_lines"),
        let(flatten(lines["words"]), _count_repeated_words).alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting strings is slow, so n-grams are first sorted as longs that pack a 32-bit hash and the
    start index. Only candidates that share a hash are then compared by text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_REPEAT_WINDOW)]

    def pack_hash_and_start(_word: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), 32) + start

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, idx: get(starts, idx + 1) - start)
        return total(gaps, lambda gap: least(gap, lit(_REPEAT_WINDOW)))

    n_ngrams = greatest(size(words) - (_REPEAT_WINDOW - 1), lit(0))
    packed_ngrams = transform(F.slice(words, 1, n_ngrams), pack_hash_and_start)
    candidates = _filter_to_duplicates(
        packed_ngrams, lambda packed: shiftright(packed, 32)
    )
    ngrams = transform(
        candidates,
        lambda packed: build_ngram_struct(packed.bitwiseAND(2**31 - 1).cast("int")),
    )
    duplicates = _filter_to_duplicates(ngrams, lambda ngram: ngram["text"])
    return let(sort_array(duplicates["start"]), count_covered_words)


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Values must sort by that key first."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, idx: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_values, idx + offset)) for offset in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, has_duplicate_key)

    return let(sort_array(values), keep_duplicates)
