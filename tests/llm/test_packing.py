"""Test tokenization against direct tokenizer calls, and best-fit packing against a linear scan."""

import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ringlake.llm import queries
from ringlake.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from ringlake.llm.tokens import DEFAULT_TOKENIZER, tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    make_doc_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_pieces(
    rows: list[tuple], piece_size: int, tokenizer_path: str
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), piece_size)):
            piece = ids[start : start + piece_size]
            pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    return sorted_tuples(pieces)


def checked_sequence_lengths(rows: list) -> dict[int, int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length or 0
    return lengths


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = Random(8)
    fragments = [
        *"aJΣς'1.,  \n\t\x1c\x85\xa0\N{COMBINING CARON}\N{COMBINING ACUTE ACCENT}"
    ]
    fragments += ["'s", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 30_000), "a " * 63, "a " * 64]
    rows = [*make_doc_rows(texts), (None, "twice"), (None, "twice")]
    docs = with_conflicting_columns(table(spark, rows), "pieces", "piece", "ids")
    pieces = tokenize_into_pieces(
        docs, 64, tokenizer_file=tokenizer_file(name)
    ).collect()
    assert sorted_tuples(
        (*row[:4], bytes(row.ids)) for row in pieces
    ) == reference_pieces(rows, 64, tokenizer_file(name))


@settings(deadline=None, database=None)
@given(st.data(), st.integers(1, 70))
def test_packer_selects_best_fit_sequence(data, capacity):
    packer, free_space = BestFitPacker(capacity), {}
    for length in data.draw(st.lists(st.integers(0, capacity), max_size=60)):
        best_fit = min(
            (free for free in free_space.values() if free >= length), default=None
        )
        sequence_id, offset = packer.place(length)
        assert free_space.get(sequence_id) == best_fit
        assert offset == capacity - free_space.get(sequence_id, capacity)
        free_space[sequence_id] = capacity - offset - length


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = Random(9)
    rows = [(n, 0, min(256, 1 + int(rng.expovariate(1 / 60)))) for n in range(6_000)]
    rows += [(None, None, None), (1, 0, 0), *[(-1, 0, 100)] * 5]
    pieces = with_conflicting_columns(
        spark.createDataFrame(rows, PIECES_SCHEMA), "offset", "sequence_id"
    )
    packed = pack_pieces(pieces, pools=7, capacity=256).collect()
    lengths = checked_sequence_lengths(packed)
    assert sorted_tuples(row[:3] for row in packed) == sorted_tuples(rows)
    assert max(lengths.values()) == 256
    assert len(lengths) <= 1.01 * sum(lengths.values()) / 256
    repacked = pack_pieces(pieces.repartition(5), pools=7, capacity=256).collect()
    assert sorted_tuples(repacked) == sorted_tuples(packed)


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(PythonException, match="fits no sequence"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], PIECES_SCHEMA), pools=1, capacity=8
        ).collect()


def test_pieces_are_recoverable_from_assembled_sequences(spark):
    rows = make_doc_rows(
        generate_text(Random(n_words), n_words) for n_words in range(1, 80)
    )
    packed = pack_pieces(
        tokenize_into_pieces(table(spark, rows), 100), pools=2, capacity=100
    )
    recovered = [
        (
            doc_id,
            piece,
            100 * piece,
            length,
            bytes(row.ids[4 * offset : 4 * (offset + length)]),
        )
        for row in assemble_sequences(packed).collect()
        for offset, length, doc_id, piece in row.pieces
    ]
    assert sorted_tuples(recovered) == reference_pieces(rows, 100, tokenizer_file())


def test_duplicate_ids_and_rows_do_not_skew_pools(spark):
    rng = Random(10)
    texts = [generate_text(rng, 20) for _ in range(1_000)]
    rows = [
        *make_doc_rows(texts[:500]),
        *((None, text) for text in texts[500:]),
        *[(3, texts[3])] * 500,
    ]
    docs = with_conflicting_columns(table(spark, rows), "pool", "ids_crc32", "hash")
    packed = pack_documents(docs, capacity=512, pool_bytes=20_000).collect()
    pieces = sorted_tuples((*row[:4], bytes(row.ids)) for row in packed)
    assert pieces == reference_pieces(rows, 512, tokenizer_file())
    assert max(checked_sequence_lengths(packed).values()) <= 512
    assert max(Counter(row.sequence_id >> 32 for row in packed).values()) < 250


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(pack_documents(table(spark, []))).collect() == []


def test_query_packs_sample_documents_near_optimally(spark, samples):
    docs = pq.read_table(samples / "sf0.01" / "documents.parquet").to_pydict()
    expected = reference_pieces(
        list(zip(docs["doc_id"], docs["text"])), 4096, tokenizer_file()
    )
    packed = queries.sequence_packing(spark, str(samples / "sf0.01")).collect()
    assert sorted_tuples(row[:5] for row in packed) == sorted_tuples(
        (*p[:4], crc32(p[4])) for p in expected
    )
    lengths = checked_sequence_lengths(packed)
    assert max(lengths.values()) <= 4096
    assert len(lengths) <= sum(lengths.values()) // 4096 + 2
