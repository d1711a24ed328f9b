"""Test the distributed language model against a dictionary-based reference implementation."""

import math
from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from ringlake.llm import queries
from ringlake.llm.arrays import mix64, hash_to_shard
from ringlake.llm.hash_arrays import ShardedHashTable
from ringlake.llm.language_model import LanguageModel, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_doc_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

START, END = "start", "end"


def reference_tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceLanguageModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.words = Counter(
            word for text in texts for word in reference_tokenize(text)
        )
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for width in range(order, 1, -1):
            counts.update([ngram[1:] for ngram in counts if len(ngram) == width])
        self.after = defaultdict(dict)
        for ngram, count in counts.items():
            self.after[ngram[:-1]][ngram[-1]] = count
        count_of_counts = Counter(
            (len(ngram), count) for ngram, count in counts.items()
        )
        self.discounts = [
            self.discount([count_of_counts[width, count] for count in range(5)])
            for width in range(1, order + 1)
        ]
        self.totals = {
            context: (
                sum(next_counts.values()),
                sum(
                    self.discounts[len(context)][min(count, 3)]
                    for count in next_counts.values()
                ),
            )
            for context, next_counts in self.after.items()
        }

    @staticmethod
    def discount(n: list[int]) -> list[float]:
        if all(n[1:]):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = (START, *reference_tokenize(text))
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        backoff_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / (len(self.words) + 1)
        )
        if ngram[:-1] not in self.totals:
            return backoff_prob
        count, (total, discount_mass) = (
            self.after[ngram[:-1]].get(ngram[-1], 0),
            self.totals[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram) - 1][min(count, 3)]
            + discount_mass * backoff_prob
        ) / total

    def scores(self, text: str | None) -> tuple:
        token_counts = [self.words[token] for token in reference_tokenize(text)]
        smoothed_total = self.words.total() + 0.5 * (len(self.words) + 1)
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
            sum(math.log10(self.probability(ngram)) for ngram in self.grams(text)),
        )


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(1, 2**20), (2, 30_000), (3, 9_000), (5, 40_000)]
)
def test_scores_match_reference_model(spark, order, shard_bytes):
    rng = Random(order)
    train_texts = [
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(150)),
        generate_text(rng, 9_000),
    ]
    train_texts += [*EDGE_CASE_TEXTS, *train_texts[:30], "la " * 70_000]
    texts = [
        *train_texts[-45:],
        generate_text(rng, 500),
        "never seen before",
        train_texts[0].upper(),
    ]
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in train_texts]), "count", "address"
    )
    model = train_language_model(docs, order, shard_bytes=shard_bytes)
    reference = ReferenceLanguageModel(train_texts, order)

    rows = model.score(
        with_conflicting_columns(table(spark, make_doc_rows(texts)), "score")
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        actual = (row.n_tokens, row.n_known, row.unigram_score, row.score)
        assert actual == pytest.approx(reference.scores(row.text))
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_reference_probabilities_sum_to_one():
    reference = ReferenceLanguageModel(
        [generate_text(Random(seed), 40) for seed in range(60)], 3
    )
    for context in [*list(reference.after)[:20], (b"never", b"seen")]:
        probs = (
            reference.probability((*context, word))
            for word in [*reference.words, b"unknown"]
        )
        assert sum(probs) == pytest.approx(1)


def test_saved_model_gives_fluent_text_lower_perplexity_than_shuffled_text(
    spark, tmp_path
):
    rng = Random(5)
    model_dir = str(tmp_path / "model")
    phrases = [generate_text(rng, 6) for _ in range(30)]
    *train_texts, fluent = (" ".join(rng.choices(phrases, k=20)) for _ in range(40))
    shuffled = " ".join(rng.sample(fluent.split(), len(fluent.split())))
    train_language_model(table(spark, make_doc_rows(train_texts)), folder=model_dir)
    scored = LanguageModel.load(spark, model_dir).score(
        table(spark, make_doc_rows([fluent, shuffled]))
    )
    fluent_perplexity, shuffled_perplexity = (
        row.perplexity for row in scored.orderBy("doc_id").collect()
    )
    assert 10 * fluent_perplexity < shuffled_perplexity
    with pytest.raises(FileExistsError):
        train_language_model(table(spark, []), folder=model_dir)


def test_model_trained_on_empty_input_treats_all_tokens_as_unknown(spark):
    model = train_language_model(table(spark, []))
    (row,) = model.score(table(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0)
    assert model.score(table(spark, [])).collect() == []


@pytest.mark.parametrize(("key_bytes", "count"), [(8, 400_000), (4, 40_000), (4, 3)])
def test_sharded_hash_table_round_trip(tmp_path, key_bytes, count):
    hashes = mix64(np.arange(count, dtype=np.uint64))
    values = np.arange(count) ** 3
    hash_table = ShardedHashTable(
        str(tmp_path / "table"), "odd cubes", 3, 1, key_bytes, shards_per_file=2
    )
    for shard in range(3):
        mask = (hash_to_shard(hashes, 3) == shard) & (values % 2 == 1)
        hash_table.write(str(tmp_path), shard, hashes[mask], [values[mask]])
    for file_index in range(hash_table.files):
        hash_table.join(str(tmp_path), file_index)
    assert (hash_table.lookup(hashes)[0] == values * (values % 2)).all()
    assert sorted(hash_table.values(2)[0]) == list(values[mask])


def test_query_trains_on_training_split_and_scores_all_documents(spark, samples):
    docs = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    held_out = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 5 == 1}
    reference = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 3
    )
    rows = queries.language_model_scores(spark, str(samples / "sf0.001")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            reference.words.total(),
        )
        actual = (row.n_tokens, row.n_known, row.base_score, row.score)
        assert actual == pytest.approx(reference.scores(texts[row.doc_id]))
