"""Interpolated modified Kneser-Ney n-gram model, trained with Spark and memory-mapped for scoring.

Based on Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling"
(1998). Each text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended.

No pruning is applied. The highest-order n-grams are counted from the texts, and each order then
emits continuation counts and context statistics for the next lower order. Records are
pre-aggregated before every shuffle and partitioned by the hash of the full n-gram to avoid skew
from frequent words.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.llm.arrays import extend_hash, segment_ids, find_runs, hash_to_shard
from ringlake.llm.hash_arrays import ShardedHashTable
from ringlake.llm.parcels import (
    EMPTY_PARCEL_TABLE,
    PARCEL_SCHEMA,
    Records,
    ShuffleRouter,
    select_records,
)
from ringlake.llm.shuffles import releasing_shuffles
from ringlake.llm.texts import (
    annotate,
    split_into_batches,
    estimate_num_partitions,
    encode_utf8,
)
from ringlake.llm.words import NOT_SPACE, Words
from ringlake.llm.workers import prepare_workers
from ringlake.scratch import new_scratch_dir
from ringlake.tables.location import Location

_END_HASH = 0
# ID 0 is reserved for out-of-vocabulary words.
_START_ID, _FIRST_WORD_ID = 1, 2
# Each n-gram stores its own count and its statistics as a context: the total count of its
# continuations, and the number of continuations with a count of 1, 2, and 3 or more.
_CONTINUATION_FIELDS = ("once", "twice", "often")
_COUNT_FIELDS = ("count", "total", *_CONTINUATION_FIELDS)
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_BATCH_BYTES = 4 * 2**20
_METADATA_FILE = "model.json"
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, unigram_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. Holds only metadata; the arrays are stored in `folder`.

    `name` is the file name prefix, which prevents collisions between copies of different models.
    `discounts` holds each order's discounts for counts of 1, 2, and 3 or more. `root` holds the
    statistics of the empty context: the total unigram count, followed by the number of unigrams
    in each of those three count buckets.
    """

    folder: str
    name: str
    order: int
    shards: int
    tokens: int
    distinct_tokens: int
    discounts: list[list[float]]
    root: list[int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model that `train_language_model` saved to `folder`."""
        location = Location(spark, folder)
        metadata = json.loads((location / _METADATA_FILE).read_text())
        return cls(**metadata | {"folder": location.uri})

    def score(self, docs: DataFrame) -> DataFrame:
        """Add language model scores for each row's full `text`, without a shuffle.

        `score` is the log10 probability, `perplexity` is per token, and `n_known` is how many of
        the `n_tokens` are in the vocabulary. `unigram_score` is the log10 probability under a
        unigram model with add-0.5 smoothing. Out-of-vocabulary words map to a single token. Null
        text is treated as empty, so only its end token is scored. Rows are scored independently,
        and existing columns with the same names are overwritten.
        """
        tables = _Tables(self.folder, self.name, self.order, self.shards)
        for table in (tables.vocabulary, *tables.grams.values()):
            table.make_mappable(docs.sparkSession)
        return annotate(
            docs, "text", partial(self._score, tables), _SCORES_SCHEMA, _BATCH_BYTES
        )

    def _score(self, tables: "_Tables", texts: pa.Array) -> list[np.ndarray]:
        ids, token_counts = tables.encode(texts)
        n_tokens = ids.counts - (self.order - 1)
        targets = ids.starts(self.order) + self.order - 1
        probability = np.full(len(targets), 1 / (self.distinct_tokens + 1))
        context = self.root
        hashes = np.zeros(len(ids.values), np.uint64)
        for width, discounts in enumerate(self.discounts, 1):
            hashes = extend_hash(np.roll(hashes, 1), ids.values)
            counts, *context_stats = tables.grams[width].lookup(hashes)
            count, (total, *continuations) = counts[targets], context
            discounted = count - np.array([0, *discounts]).take(count, mode="clip")
            backoff = sum(n * discount for n, discount in zip(continuations, discounts))
            np.divide(
                discounted + backoff * probability,
                total,
                out=probability,
                where=total > 0,
            )
            context = [column[targets - 1] for column in context_stats]

        sum_by_doc = partial(np.bincount, segment_ids(n_tokens))
        score = sum_by_doc(np.log10(probability))
        p_unigram = (token_counts + 0.5) / (
            self.tokens + 0.5 * (self.distinct_tokens + 1)
        )
        n_known = sum_by_doc(token_counts > 0).astype(np.int64)
        return [
            n_tokens,
            n_known,
            sum_by_doc(np.log10(p_unigram)),
            score,
            10 ** (-score / n_tokens),
        ]


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 3 * 2**20,
) -> LanguageModel:
    """Count all n-grams in `text` up to `order` and save the model to a new shared folder.

    Null text is treated as empty, rows are not deduplicated, and other columns are ignored. An
    order with too few n-grams to estimate discounts falls back to 0.5, 1 and 1.5. A model trained
    on empty input assigns probability 1 to every text. Each task holds the n-grams for roughly
    `shard_bytes` of text in memory.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = docs.sparkSession
    prepare_workers(spark)
    location = Location(spark, folder or new_scratch_dir(spark))
    if location.exists():
        raise FileExistsError(location.path)
    workspace = Location(spark, new_scratch_dir(spark))
    trainer = _ModelTrainer(
        location.uri, workspace.uri, order, estimate_num_partitions(docs, shard_bytes)
    )
    texts = docs.select(encode_utf8("text").alias("text"))

    with releasing_shuffles(spark):
        word_counts = texts.mapInArrow(trainer.count_words, PARCEL_SCHEMA)
        sizes = trainer.words.deliver(
            word_counts, trainer.store_words, "tokens long, words long"
        )
        ((tokens, distinct_tokens),) = sizes.select(
            F.sum("tokens"), F.sum("words")
        ).collect()
        trainer.finish(spark, [trainer.vocabulary])

        parcels = texts.mapInArrow(trainer.count_grams, PARCEL_SCHEMA)
        for width in range(order, 0, -1):
            parcels = trainer.route(width).deliver(
                parcels, partial(trainer.store_grams, width)
            )
        _run(parcels)
        trainer.finish(spark, list(trainer.grams.values()))

    histograms = trainer.spectra(spark)
    total, n1, n2, *n3_plus = histograms[0]
    model = LanguageModel(
        folder=location.uri,
        name=trainer.name,
        order=order,
        shards=trainer.shards,
        tokens=tokens,
        distinct_tokens=distinct_tokens,
        discounts=[_estimate_discounts(histogram[1:5]) for histogram in histograms],
        root=[total, n1, n2, sum(n3_plus)],
    )
    (location / _METADATA_FILE).write_text(json.dumps(asdict(model)))
    return model


def _run(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _estimate_discounts(histogram: list[int]) -> list[float]:
    """Estimate one order's discounts from the number of n-grams with each count from 1 to 4."""
    if not all(histogram):
        return _FALLBACK_DISCOUNTS
    ratio = histogram[0] / (histogram[0] + 2 * histogram[1])
    discounts = [
        k - (k + 1) * ratio * histogram[k] / histogram[k - 1] for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


class _Tables:
    """A model's lookup tables: the vocabulary (word IDs and counts) and one per n-gram order."""

    def __init__(self, folder: str, name: str, order: int, shards: int):
        self.name = name
        self.order = order
        self.shards = shards
        self.vocabulary = ShardedHashTable(folder, f"{name}-vocabulary", shards, 2)
        # Highest-order n-grams are never used as contexts, so they need no context statistics.
        self.counts = dict.fromkeys(range(1, order), _COUNT_FIELDS) | {
            order: _COUNT_FIELDS[:1]
        }
        self.grams = {
            width: ShardedHashTable(
                folder, f"{name}-{width}-grams", shards, len(fields), key_bytes=4
            )
            for width, fields in self.counts.items()
        }

    def encode(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Return token IDs left-padded with start tokens, and each token's training count."""
        tokens = _tokenize(texts)
        ids, counts = self.vocabulary.lookup(tokens.values)
        return (
            Words(ids, tokens.offsets).padded(_START_ID, before=self.order - 1),
            counts,
        )


class _ModelTrainer(_Tables):
    """Spark tasks that build a model's tables, staging their shards in a shared `workspace`."""

    def __init__(self, folder: str, workspace: str, order: int, shards: int):
        super().__init__(folder, uuid4().hex[:8], order, shards)
        self.workspace = workspace
        self.words = ShuffleRouter({"hash": "u8", "count": "i8"}, shards)

    def count_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial token counts, packed for the shuffle."""
        for texts in _iter_text_batches(batches):
            hashes, counts = np.unique(_tokenize(texts).values, return_counts=True)
            records = {"hash": hashes, "count": counts}
            yield from self.words.pack(
                records, hash_to_shard(hashes, self.shards)
            ).to_batches()

    def store_words(self, shard: int, words: Records) -> pa.Table:
        """Write one vocabulary shard and return its total and distinct token counts.

        Frequent words are assigned smaller IDs, which take fewer bytes.
        """
        words = _sum_by_key(words, ["hash"], words["hash"])
        words = select_records(words, np.argsort(-words["count"], kind="stable"))
        ids = _FIRST_WORD_ID + shard + self.shards * np.arange(len(words["hash"]))
        self.vocabulary.write(
            self.workspace, shard, words["hash"], [ids, words["count"]]
        )
        return pa.table({"tokens": [int(words["count"].sum())], "words": [len(ids)]})

    def count_grams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial counts of the highest-order n-grams, packed for the shuffle."""
        for texts in _iter_text_batches(batches):
            ids, _ = self.encode(texts)
            starts = ids.starts(self.order)
            words = [ids.values[offset:][starts] for offset in range(self.order)]
            records = _preaggregate_ngrams(
                words, {"count": np.ones(len(starts), np.int64)}
            )
            yield from self._send([records], self.order).to_batches()

    def store_grams(self, width: int, shard: int, ngrams: Records) -> pa.Table:
        """Write one shard of n-grams and return packed counts for the next lower order."""
        names = _word_fields(width)
        ngrams = _sum_by_key(ngrams, names, _hashes(ngrams, width))
        # An n-gram with multiple start tokens is a padded shorter n-gram at the start of a text.
        is_padded = sum(ngrams[name] == _START_ID for name in names) > 1
        columns = [ngrams[name][~is_padded] for name in self.counts[width]]
        self.grams[width].write(
            self.workspace, shard, _hashes(ngrams, width)[~is_padded], columns
        )
        if width == 1:
            return EMPTY_PARCEL_TABLE
        return self._send(
            list(_emit_lower_order_counts(ngrams, is_padded, width)), width - 1
        )

    def finish(self, spark: SparkSession, tables: list[ShardedHashTable]) -> None:
        """Merge each table's staged shards into its final files, using one task per file."""
        files = [(table, file_id) for table in tables for file_id in range(table.files)]

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for table, file_id in (files[i] for i in batch["id"].to_pylist()):
                    table.join(self.workspace, file_id)
                yield batch

        _run(
            spark.range(0, len(files), numPartitions=len(files)).mapInArrow(
                merge, "id long"
            )
        )
        for table in tables:
            table.make_mappable(spark)

    def spectra(self, spark: SparkSession) -> list[list[int]]:
        """Return each order's total count and count-of-counts histogram (1, 2, 3, 4, 5 or more)."""
        names = ["width", "total", *(f"n{count}" for count in range(1, 6))]

        def get_stats(width: int, shard: int) -> dict[str, int]:
            counts = self.grams[width].values(shard)[0]
            histogram = np.bincount(np.minimum(counts, 5), minlength=6)[1:]
            return dict(zip(names, [width, int(counts.sum()), *histogram.tolist()]))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                yield pa.RecordBatch.from_pylist(
                    [get_stats(width, shard) for width in self.grams]
                )

        stats = spark.range(self.shards).mapInArrow(
            read, ", ".join(f"{n} long" for n in names)
        )
        return [
            list(row[1:])
            for row in sorted(stats.groupBy("width").sum(*names[1:]).collect())
        ]

    def route(self, width: int) -> ShuffleRouter:
        """Return the router that shuffles one order's partial counts to their shards."""
        fields = dict.fromkeys(_word_fields(width), "u8") | dict.fromkeys(
            self.counts[width], "i8"
        )
        return ShuffleRouter(fields, self.shards)

    def _send(self, parts: list[Records], width: int) -> pa.Table:
        """Pack partial counts by destination shard, filling missing count fields with 0."""
        router = self.route(width)
        zeros = [np.zeros(len(part["word0"]), np.uint8) for part in parts]
        ngrams = {
            name: np.concatenate(
                [part.pop(name, zero) for part, zero in zip(parts, zeros)]
            )
            for name in router.fields
        }
        return router.pack(ngrams, hash_to_shard(_hashes(ngrams, width), self.shards))


def _emit_lower_order_counts(
    ngrams: Records, is_padded: np.ndarray, width: int
) -> Iterator[Records]:
    """Yield continuation counts for n-gram suffixes, then context statistics for prefixes."""
    words, count = [ngrams[name] for name in _word_fields(width)], ngrams["count"]
    yield _preaggregate_ngrams(words[1:], {"count": np.where(is_padded, count, 1)})
    count = count[~is_padded]
    buckets = {
        name: np.minimum(count, 3) == k
        for k, name in enumerate(_CONTINUATION_FIELDS, 1)
    }
    yield _preaggregate_ngrams(
        [word[~is_padded] for word in words[:-1]], {"total": count} | buckets
    )


def _preaggregate_ngrams(words: list[np.ndarray], counts: Records) -> Records:
    """Sum counts per n-gram before a shuffle, sorting by first word for better compression."""
    names = _word_fields(len(words))
    ngrams = dict(zip(names, words)) | counts
    return _sum_by_key(
        ngrams, names, words[0] << 32 | _hashes(ngrams, len(words)) >> 32
    )


def _sum_by_key(records: Records, keys: list[str], sort_by: np.ndarray) -> Records:
    """Sort the records and sum the non-key fields over each run of equal keys."""
    order = np.argsort(sort_by)
    sorted_keys = {name: records[name][order] for name in keys}
    run_starts, _ = find_runs(*sorted_keys.values())
    return select_records(sorted_keys, run_starts) | {
        name: np.add.reduceat(column[order], run_starts, dtype=np.int64)
        for name, column in records.items()
        if name not in keys
    }


def _word_fields(width: int) -> list[str]:
    return [f"word{i}" for i in range(width)]


def _hashes(ngrams: Records, width: int) -> np.ndarray:
    return reduce(extend_hash, (ngrams[name] for name in _word_fields(width)), 0)


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(texts, NOT_SPACE).padded(_END_HASH, after=1)


def _iter_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        texts
        for batch in batches
        for texts in split_into_batches(batch["text"], _BATCH_BYTES)
    )
