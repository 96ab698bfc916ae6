"""Approximate nearest neighbours using cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash function rotates a unit vector with three rounds of random sign flips and a fast Hadamard transform, then
returns the nearest signed axis. Every vector is indexed in one bucket per hash table. Queries probe their most likely
buckets and are shuffled together with the vectors in them, which are ranked by exact inner product. Skewed buckets are
split across tasks.

The number of probes needed for a given recall depends on the data. The search therefore first computes exact
neighbours for a sample of the queries against all rows, then uses the fewest probes that reach the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tillworks.operators.lookup import lookup_join
from tillworks.scratch import materialize
from tillworks.session import get_shuffle_partitions

ROTATION_ROUNDS = 3
_HASH_BATCH_SIZE = 1024
_VALUES_PER_CALL = 2**23
_SCORES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class NeighbourSearchConfig:
    """Settings for approximate nearest neighbour search.

    `bucket_rows` is the target mean bucket size, and `tile` limits the candidates or queries compared in one call.
    The probe count is tuned to reach `recall` on at most `tuning_queries` queries, which bounds the data collected to
    the driver.
    """

    tables: int = 12
    bucket_rows: int = 512
    tile: int = 2048
    recall: float = 0.96
    tuning_queries: int = 200
    seed: int = 0


class CrossPolytopeLSH:
    """Hash functions for all LSH tables. A table concatenates several hashes if one yields too few buckets."""

    def __init__(self, dimensions: int, buckets: float, tables: int, seed: int):
        self.width = 1 << max(dimensions - 1, 1).bit_length()
        self.axes = [min(self.width, max(math.ceil(buckets / 2), 8))]
        while self.buckets < buckets:
            self.axes.append(min(self.width, math.ceil(buckets / self.buckets / 2)))
        shape = (tables, len(self.axes), ROTATION_ROUNDS, self.width, 1)
        self.signs = np.random.default_rng(seed).choice(
            np.array([-1, 1], np.float32), shape
        )

    @property
    def buckets(self) -> int:
        return math.prod(2 * num_axes for num_axes in self.axes)

    def probe(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top `num_probes` buckets to search per vector and table, starting with the vector's own bucket."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self.width, len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1]] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        table_buckets = [
            self._probe_table(unit_vectors, signs, num_probes) + i * self.buckets
            for i, signs in enumerate(self.signs)
        ]
        return np.stack(table_buckets, axis=1)

    def _probe_table(
        self, unit_vectors: np.ndarray, signs: np.ndarray, num_probes: int
    ) -> np.ndarray:
        """Return one table's top buckets, ranked by the sum of the rotated components along their signed axes."""
        num_rows = unit_vectors.shape[1]
        buckets = np.zeros((num_rows, 1), np.int64)
        scores = np.zeros((num_rows, 1), np.float32)
        for num_axes, hash_signs in zip(self.axes, signs, strict=True):
            rotated = unit_vectors
            for round_signs in hash_signs:
                rotated = hadamard_transform(rotated * round_signs)
            projections = np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
            combined = (scores[:, :, None] + projections[:, None, :]).reshape(
                num_rows, -1
            )
            best = (
                combined.argmax(axis=1)[:, None]
                if num_probes == 1
                else np.argsort(-combined, kind="stable")[:, :num_probes]
            )
            buckets = np.take_along_axis(
                buckets, best // (2 * num_axes), axis=1
            ) * 2 * num_axes + best % (2 * num_axes)
            scores = np.take_along_axis(combined, best, axis=1)
        return buckets


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in O(n log n) time."""
    width = len(columns)
    result = np.multiply(columns, width**-0.5, order="C")
    for step in range(width.bit_length() - 1):
        halves = result.reshape(width >> step + 1, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: NeighbourSearchConfig = NeighbourSearchConfig(),
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The result has `query_id`, a 1-based `rank`,
    `vec_id` and the inner product as `score`. A query never matches its own id, and ties are broken by lowest id.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    component. Duplicate ids keep their minimum vector. Shorter vectors are zero-padded.
    """
    vectors_df = materialize(_prepare_vectors(vectors))
    queries_df = materialize(_prepare_vectors(queries))
    dimensions = vectors_df.union(queries_df).agg(F.max(size("vector"))).first()[0] or 1
    lsh = CrossPolytopeLSH(
        dimensions, vectors_df.count() / search.bucket_rows, search.tables, search.seed
    )
    num_probes = _tune_probe_count(vectors_df, queries_df, lsh, dimensions, k, search)

    def add_buckets(df: DataFrame, buckets_per_table: int, is_query: bool) -> DataFrame:
        buckets = _assign_buckets(
            col("vector"), lsh, dimensions, buckets_per_table
        ).alias("buckets")
        return materialize(
            df.select("vec_id", "vector", lit(is_query).alias("is_query"), buckets)
        )

    index_df = add_buckets(vectors_df, 1, is_query=False)
    results = []
    while True:
        results.append(
            materialize(
                _join_and_rank_buckets(
                    index_df.union(add_buckets(queries_df, num_probes, is_query=True)),
                    dimensions,
                    k,
                    search.tile,
                )
            )
        )
        completed_df = results[-1].filter(col("rank") == k).select("query_id")
        queries_df = materialize(
            queries_df.join(completed_df, col("vec_id") == col("query_id"), "left_anti")
        )
        if num_probes == lsh.buckets or queries_df.isEmpty():
            return reduce(DataFrame.unionByName, results)
        # Queries in sparse regions found fewer than k neighbours, so retry them with more probes.
        results[-1], num_probes = results[-1].join(completed_df, "query_id"), min(
            4 * num_probes, lsh.buckets
        )


def _join_and_rank_buckets(
    entries_df: DataFrame, dimensions: int, k: int, tile_size: int
) -> DataFrame:
    """Match queries to indexed vectors on `buckets` and return the top `k` candidates per query."""

    def rank_tiles(bundle: pa.Table) -> pa.Table:
        return _rank_bundle(bundle, dimensions, k)

    num_partitions = get_shuffle_partitions(entries_df.sparkSession)
    num_values = (entries_df.agg(F.sum(size("buckets"))).first()[0] or 0) * dimensions
    bundle = pmod(
        xxhash64("bucket", "tile"),
        lit(max(num_partitions, math.ceil(num_values / _VALUES_PER_CALL))),
    )
    tiles_df = _assign_tiles(
        entries_df.withColumn("bucket", explode("buckets")).drop("buckets"), tile_size
    )
    bundled_df = tiles_df.withColumn("bundle", bundle.cast("int")).repartitionById(
        num_partitions, "bundle"
    )
    return _rank_top_k(
        bundled_df.groupBy("bundle").applyInArrow(rank_tiles, _SCORES_SCHEMA), k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def _tune_probe_count(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    lsh: CrossPolytopeLSH,
    dimensions: int,
    k: int,
    search: NeighbourSearchConfig,
) -> int:
    """Increase the probe count in 25% steps until a sample of the queries reaches the target recall."""
    sample = (
        queries_df.orderBy(xxhash64("vec_id")).limit(search.tuning_queries).toArrow()
    )

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_top_k(sample, pa.table(batch), dimensions, k).to_batches()

    # Small enough to broadcast: at most k rows per sampled query.
    exact_df = broadcast(
        _rank_top_k(vectors_df.mapInArrow(find_exact_neighbours, _SCORES_SCHEMA), k)
    )
    ground_truth = (
        vectors_df.join(exact_df, "vec_id").select("query_id", "vector").toArrow()
    )
    if not ground_truth.num_rows:
        return 1
    true_buckets = lsh.probe(_to_matrix(ground_truth["vector"], dimensions), 1)
    query_idx = pc.index_in(ground_truth["query_id"], sample["vec_id"]).to_numpy()
    sample_matrix = _to_matrix(sample["vector"], dimensions)
    num_probes = 1
    while num_probes < lsh.buckets:
        probed = lsh.probe(sample_matrix, num_probes)
        if (
            np.mean(
                [
                    (probed[i] == buckets).any()
                    for i, buckets in zip(query_idx, true_buckets, strict=True)
                ]
            )
            >= search.recall
        ):
            break
        num_probes = math.ceil(num_probes * 1.25)
    return min(num_probes, lsh.buckets)


def _assign_buckets(
    vector: Column, lsh: CrossPolytopeLSH, dimensions: int, num_probes: int
) -> Column:
    @arrow_udf("array<long>")
    def probe_buckets(vectors: pa.Array) -> pa.Array:
        batches = (
            vectors[start : start + _HASH_BATCH_SIZE]
            for start in range(0, len(vectors), _HASH_BATCH_SIZE)
        )
        buckets = np.concatenate(
            [lsh.probe(_to_matrix(batch, dimensions), num_probes) for batch in batches]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(buckets) + 1) * buckets[0].size, buckets.ravel()
        )

    return probe_buckets(vector)


def _assign_tiles(entries_df: DataFrame, tile_size: int) -> DataFrame:
    """Add `tile`, salting both sides of oversized buckets so each (query salt, candidate salt) pair gets one tile."""
    counts = {
        "query_parts": count_if("is_query"),
        "member_parts": count_if(~col("is_query")),
    }
    splits_df = entries_df.groupBy("bucket").agg(
        *(ceil(n / tile_size).alias(name) for name, n in counts.items())
    )
    joined_df = lookup_join(
        entries_df, materialize(splits_df.filter(greatest(*counts) > 1)), "bucket"
    )
    query_splits, candidate_splits = (greatest(name, lit(1)) for name in counts)
    query_salt, candidate_salt = (
        pmod(xxhash64("vec_id"), splits) for splits in (query_splits, candidate_splits)
    )
    row_tiles = sequence(
        query_salt * candidate_splits, (query_salt + 1) * candidate_splits - 1
    )
    column_tiles = sequence(
        candidate_salt, query_splits * candidate_splits - 1, candidate_splits
    )
    return joined_df.select(
        *entries_df.columns,
        explode(when(col("is_query"), row_tiles).otherwise(column_tiles)).alias("tile")
    )


def _rank_top_k(scores_df: DataFrame, k: int) -> DataFrame:
    """Merge the per-task top `k` results into a global top `k` per query.

    A pair found in several hash tables has the same score each time, so its duplicates share a rank.
    """
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        scores_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _rank_bundle(bundle: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Return the top `k` candidates per query across all tiles of the bundle that contain the query."""
    bundle = bundle.sort_by(
        [("bucket", "ascending"), ("tile", "ascending"), ("is_query", "descending")]
    )
    bucket, tile, is_query = (
        bundle[name].to_numpy() for name in ("bucket", "tile", "is_query")
    )
    starts = np.flatnonzero(np.diff(bucket, prepend=-1) | np.diff(tile, prepend=-1))
    results = []
    for start, end in pairwise([*starts.tolist(), len(bucket)]):
        candidate_start = start + np.count_nonzero(is_query[start:end])
        results.append(
            _exact_top_k(
                bundle[start:candidate_start],
                bundle[candidate_start:end],
                dimensions,
                k,
            )
        )
    return _select_top_k(
        *(column.to_numpy() for column in pa.concat_tables(results).columns), k
    )


def _exact_top_k(
    queries: pa.Table, candidates: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return the top `k` candidates per query by exact inner product.

    Rounding in a matrix product depends on position, so identical vectors could get different scores. The product is
    therefore only used to build a shortlist, with a tolerance for that error. Final scores are summed in component
    order.
    """
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    left = _to_matrix(queries["vector"], dimensions)
    right = _to_matrix(candidates["vector"], dimensions)
    is_shortlisted = query_ids[:, None] != candidate_ids
    if len(candidate_ids) > k:
        approx_scores = np.where(is_shortlisted, left @ right.T, -np.inf)
        tolerance = (
            4
            * dimensions
            * np.finfo(float).eps
            * np.abs(left).sum(axis=1)
            * np.abs(right).max()
        )
        is_shortlisted &= (
            approx_scores
            >= (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
        )
    query_idx, candidate_idx = np.nonzero(is_shortlisted)
    scores = np.zeros(len(query_idx))
    for query_values, candidate_values in zip(left.T, right.T, strict=True):
        scores += query_values[query_idx] * candidate_values[candidate_idx]
    return _select_top_k(query_ids[query_idx], candidate_ids[candidate_idx], scores, k)


def _select_top_k(
    query_ids: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Deduplicate scored pairs and keep the top `k` per query."""
    order = np.lexsort((candidate_ids, -scores, query_ids))
    is_duplicate = (np.diff(query_ids[order]) == 0) & (
        np.diff(candidate_ids[order]) == 0
    )
    order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[top_idx],
            "vec_id": candidate_ids[top_idx],
            "score": scores[top_idx],
        }
    )
