"""Helpers for building small synthetic corpora, with edge cases every operator must handle."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ne su ra té ön bi da ve xu pol ter ing".split()

_EDGE_CASE_CHARACTERS = "\x00\xa0 İ \N{KELVIN SIGN} 😀 字"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    _EDGE_CASE_CHARACTERS,
    "\n\n.\n",
    "a" * 3000,
]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate one line of `num_words` synthetic words, in sentences ending with a period."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    punctuated = (
        word + "." * (i % 9 == 8 or i == num_words - 1) for i, word in enumerate(words)
    )
    return " ".join(punctuated).capitalize()


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_doc_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Return (id, text) rows with sequential IDs."""
    return list(enumerate(texts))


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) rows."""
    schema = pa.schema({id_col: pa.int64(), text_col: pa.string()})
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names, plus two whose names require escaping."""
    return df.withColumns({name: lit("extra") for name in (*names, "a.b", "c `d")})


def sorted_tuples(rows: Iterable[tuple]) -> list[tuple]:
    """Return rows as plain tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
