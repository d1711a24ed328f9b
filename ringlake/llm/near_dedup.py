"""Near-duplicate clustering using ProbMinHash signatures, LSH banding and exact verification.

Buckets are never expanded into all candidate pairs:

1. Exact duplicates are reduced to one representative. Representatives with a matching band share
   a bucket.
2. The most central member of each bucket becomes its leader, and the other members (followers) are
   verified against it. This resolves a large group of near duplicates in linear time.
3. A follower that does not match its leader may still match another follower. Followers with too
   many unique shingles cannot and are pruned, which removes documents that merely share a passage.
   The rest are compared exactly, in bounded-size tiles that emit only a spanning forest.
4. Clusters are the connected components of the verified edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    every,
    explode,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from ringlake.llm import probminhash
from ringlake.llm.arrays import find
from ringlake.llm.components import connected_components
from ringlake.llm.probminhash import Bags
from ringlake.llm.shuffles import releasing_shuffles
from ringlake.llm.texts import annotate, split_into_batches, encode_utf8
from ringlake.operators.bloom import bloom_prefilter
from ringlake.operators.joins import skew_join
from ringlake.operators.ranking import first_per_key
from ringlake.scratch import materialize

_SIMILARITY_TOLERANCE = 1e-9
_BOUND_TOLERANCE = 1e-3
# Shorter texts are counted at this size, which bounds the number of texts per tile.
_MIN_TEXT_BYTES = 2048
_SHINGLE_BATCH_SIZE = 4096
# The document id plus a hash of the text, to distinguish rows that share an id.
_ROW_KEYS = ["doc_id", "version"]


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters documents whose shingles have a probability Jaccard index of at least `threshold`.

    Shingles are `shingle_words` consecutive whitespace-delimited words, ASCII-lowercased and
    weighted by count. With the default bands, the false negative rate is 6 in 100,000 for pairs at
    similarity 0.8 and 3 in 10 million at 0.85. There are no false positives. Each side of a tile
    holds about `tile_bytes` of text.

    A text shorter than `shingle_words` is a single shingle, so it matches only its exact
    duplicates. Null and blank texts are duplicates of each other. Rows that share an id are each
    compared by their own text, so two clusters can have the same minimum id. Rows with a null id
    are excluded from matching.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    tile_bytes: int = 2**20

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and the minimum id in its cluster as `class_id`.

        `class_id` is null for a null id. Other columns are ignored. Empty input gives empty output.
        """
        sketches, components = self._components(docs)
        min_ids = components.groupBy("root").agg(
            F.min("first.doc_id").alias("class_id")
        )
        bag_class_ids = skew_join(components, min_ids, "root").select("bag", "class_id")
        class_id = when(col("doc_id").isNotNull(), col("class_id"))
        return skew_join(sketches, bag_class_ids, "bag").select(
            "doc_id", class_id.alias("class_id")
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping the minimum-id row of each cluster and all null-id rows.

        All columns are preserved. Ties on id are broken by a hash of the text, then by the
        other columns.
        """
        _, components = self._components(docs)
        first_keys = (
            components.groupBy("root")
            .agg(F.min("first").alias("first"))
            .select("first.*")
        )
        rows = docs.select("doc_id", xxhash64(encode_utf8("text")), struct("*")).toDF(
            *_ROW_KEYS, "row"
        )
        tiebreaker = to_json(col("row").dropFields("text"))
        deduped = first_per_key(
            rows.join(first_keys, _ROW_KEYS, "semi"), _ROW_KEYS, [tiebreaker]
        ).select("row.*")
        return deduped.union(docs.filter("doc_id IS NULL"))

    def _components(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's `doc_id` and `bag`, and each bag's `first` row and component `root`.

        Nodes are generated row ids rather than document ids, so a duplicate `doc_id` neither
        creates an edge nor loads extra text.
        """
        texts = docs.select(col("doc_id").cast("long"), encode_utf8("text")).toDF(
            "doc_id", "text"
        )
        texts = texts.withColumn("version", xxhash64("text"))
        sketched = annotate(
            texts, "text", self._sketch, "bag binary, buckets array<long>"
        )
        with_node_ids = sketched.drop("text").withColumn(
            "node", monotonically_increasing_id()
        )
        sketches = materialize(with_node_ids)
        by_bag = sketches.filter("doc_id IS NOT NULL").groupBy("bag")
        min_node = F.min("node").alias("node")
        with releasing_shuffles(docs.sparkSession):
            members = _find_bucket_collisions(
                by_bag.agg(min_node, any_value("buckets").alias("buckets"))
            )
            candidate_keys = materialize(
                sketches.select("node", *_ROW_KEYS).join(members, "node", "semi")
            )
            # Prefilter to avoid shuffling every text when `candidate_keys` is too large to broadcast.
            prefiltered = bloom_prefilter(texts, candidate_keys.select(*_ROW_KEYS))
            candidates = skew_join(
                prefiltered, candidate_keys, _ROW_KEYS, "inner"
            ).select("node", "text")
            roots = connected_components(
                self._links(members, materialize(candidates.distinct()))
            )

        bags = by_bag.agg(min_node, F.min(struct(*_ROW_KEYS)).alias("first")).join(
            roots, "node", "left"
        )
        components = bags.select("bag", "first", coalesce("root", "node").alias("root"))
        return sketches.select("doc_id", "bag"), components

    def _links(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        followers = materialize(
            self._verified(_assign_bucket_leaders(members), candidates)
        )
        leader_edges = followers.filter("linked").select("node", "leader")
        return leader_edges.union(self._links_between_followers(followers, candidates))

    def _sketch(self, texts: pa.Array) -> list:
        bags = Bags.of(texts, self.shingle_words)
        signatures = probminhash.compute_signatures(bags, self.bands * self.band_rows)
        buckets = probminhash.hash_bands(signatures, self.bands).view(np.int64)
        return [[digest.tobytes() for digest in bags.digests()], list(buckets)]

    def _verified(self, followers: DataFrame, texts: DataFrame) -> DataFrame:
        """Return each `node` and `leader` pair, with `linked` true if it meets the threshold."""

        def iter_bags(column: pa.Array) -> Iterator[probminhash.ShingleBag]:
            for batch in split_into_batches(column):
                yield from map(
                    Bags.of(batch, self.shingle_words).bag, range(len(batch))
                )

        def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                map(self._alike, iter_bags(left), iter_bags(right)), pa.bool_()
            )

        with_leader_text = skew_join(
            followers, texts.toDF("leader", "leader_text"), "leader", "inner"
        )
        linked = arrow_udf(are_similar, "boolean")("text", "leader_text")
        return with_leader_text.join(texts, "node").select(
            "node", "leader", linked.alias("linked")
        )

    def _alike(
        self, left: probminhash.ShingleBag, right: probminhash.ShingleBag
    ) -> bool:
        return (
            probminhash.probability_jaccard(left, right)
            >= self.threshold - _SIMILARITY_TOLERANCE
        )

    def _links_between_followers(
        self, followers: DataFrame, texts: DataFrame
    ) -> DataFrame:
        is_unresolved = (count("*") > 1) & ~every("linked")
        unresolved_leaders = (
            followers.groupBy("leader").agg(is_unresolved.alias("open")).filter("open")
        )
        unresolved = materialize(
            skew_join(followers, unresolved_leaders, "leader", "semi")
        )
        candidates = self._with_enough_in_common(texts.join(unresolved, "node", "semi"))

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            edges = np.array(list(self._spanning_links(tile)), np.int64).reshape(-1, 2)
            return pa.table({"node": edges[:, 0], "other": edges[:, 1]})

        tiles = self._tiled(materialize(unresolved.join(candidates, "node")))
        return tiles.groupBy("leader", "row", "column").applyInArrow(
            find_tile_edges, "node long, other long"
        )

    def _with_enough_in_common(self, texts: DataFrame) -> DataFrame:
        """Prune texts that share too few shingles to reach the threshold.

        The fraction of a text's weight found in any other text is an upper bound on its similarity.
        """

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nodes = batch["node"].to_numpy()
                for text_batch in split_into_batches(batch["text"]):
                    bags = Bags.of(text_batch, self.shingle_words)
                    columns = [
                        nodes[bags.texts],
                        bags.shingles.view(np.int64),
                        bags.shares(),
                    ]
                    yield pa.record_batch(columns, names=["node", "shingle", "share"])
                    nodes = nodes[len(text_batch) :]

        shingle_stats = (
            texts.mapInArrow(explode_shingles, "node long, shingle long, share double")
            .groupBy("shingle")
            .agg(count("*"), F.min("node"), F.min("share"))
            .toDF("shingle", "holders", "node", "share")
        )
        unique_weights = (
            shingle_stats.filter("holders = 1")
            .groupBy("node")
            .agg(F.sum("share").alias("share"))
        )
        can_match = zeroifnull("share") <= 1 - self.threshold + _BOUND_TOLERANCE
        return (
            texts.join(unique_weights, "node", "left")
            .filter(can_match)
            .select("node", "text")
        )

    def _tiled(self, followers: DataFrame) -> DataFrame:
        """Build a tile grid per leader: unlinked followers on the rows, and all on the columns."""
        tile_fraction = (
            greatest(octet_length("text"), lit(_MIN_TEXT_BYTES)) / self.tile_bytes
        )
        grids = followers.groupBy("leader").agg(
            ceil(F.sum(when(~col("linked"), tile_fraction))).alias("rows"),
            ceil(F.sum(tile_fraction)).alias("columns"),
            count("*").alias("members"),
        )
        with_grid = skew_join(
            followers, grids.filter("rows > 0 AND members > 1"), "leader", "inner"
        )

        def hash_to_index(count_col: str) -> Column:
            return pmod(xxhash64("node"), count_col)

        def explode_indices(count_col: str) -> Column:
            return explode(sequence(lit(0), col(count_col) - 1))

        def assign_tiles(
            df: DataFrame, is_query: bool, row: Column, column: Column
        ) -> DataFrame:
            tile_cols = [
                lit(is_query).alias("asks"),
                row.alias("row"),
                column.alias("column"),
            ]
            return df.select("leader", "node", "linked", "text", *tile_cols)

        queries = assign_tiles(
            with_grid.filter("NOT linked"),
            True,
            hash_to_index("rows"),
            explode_indices("columns"),
        )
        return queries.union(
            assign_tiles(
                with_grid, False, explode_indices("rows"), hash_to_index("columns")
            )
        )

    def _spanning_links(self, tile: pa.Table) -> Iterator[tuple[int, int]]:
        """Verify a tile's candidate pairs and yield the matches, skipping already connected pairs."""
        bags = Bags.of(tile["text"], self.shingle_words)
        nodes = tile["node"].to_numpy()
        is_query = tile["asks"].to_numpy()
        cluster_ids = np.where(
            tile["linked"].to_numpy(), tile["leader"].to_numpy(), nodes
        )
        rows, columns = np.nonzero(
            _similarity_upper_bounds(bags, is_query)
            >= self.threshold - _BOUND_TOLERANCE
        )
        for left, right in zip(
            np.flatnonzero(is_query)[rows], np.flatnonzero(~is_query)[columns]
        ):
            if cluster_ids[left] != cluster_ids[right] and self._alike(
                bags.bag(left), bags.bag(right)
            ):
                cluster_ids[cluster_ids == cluster_ids[left]] = cluster_ids[right]
                yield nodes[left], nodes[right]


def _find_bucket_collisions(representatives: DataFrame) -> DataFrame:
    """Return `node`, `bucket` and the member `count` for buckets with more than one member."""
    members = representatives.select("node", explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    return materialize(skew_join(members, shared_buckets, "bucket", "inner"))


def _assign_bucket_leaders(members: DataFrame) -> DataFrame:
    """Pair each `node` with the `leader` of each of its buckets: the member with most collisions."""
    with_collisions = members.withColumn(
        "met", F.sum("count").over(Window.partitionBy("node"))
    )
    leaders = with_collisions.groupBy("bucket").agg(
        min_by("node", struct(-col("met"), "node")).alias("leader")
    )
    with_leaders = skew_join(members, leaders, "bucket", "inner")
    return with_leaders.filter("node != leader").select("node", "leader").distinct()


def _similarity_upper_bounds(bags: Bags, is_row: np.ndarray) -> np.ndarray:
    """Compute an upper bound on the similarity of each row text to each column text.

    If the shared shingles make up fractions a and b of the two texts' weights, the bound is
    ab / (a + b - ab). It is exact for unweighted sets.
    """
    text_ids, weights = bags.texts, bags.shares()
    shared_shingles = np.intersect1d(
        bags.shingles[is_row[text_ids]], bags.shingles[~is_row[text_ids]]
    )
    entries, shingle_ids = find(shared_shingles, bags.shingles)
    a, b = np.zeros((2, is_row.sum(), (~is_row).sum()), np.float32)
    for start in range(0, len(shared_shingles), _SHINGLE_BATCH_SIZE):
        width = min(_SHINGLE_BATCH_SIZE, len(shared_shingles) - start)
        in_batch = (shingle_ids >= start) & (shingle_ids < start + width)
        matrix = np.zeros((len(is_row), width), np.float32)
        matrix[text_ids[entries[in_batch]], shingle_ids[in_batch] - start] = weights[
            entries[in_batch]
        ]
        a += matrix[is_row] @ np.sign(matrix[~is_row]).T
        b += np.sign(matrix[is_row]) @ matrix[~is_row].T
    return a * b / np.maximum(a + b - a * b, np.finfo(np.float32).tiny)
