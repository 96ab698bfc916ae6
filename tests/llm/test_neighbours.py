import math

import numpy as np
import pytest

from tests.llm import corpus
from tests.support import assert_rows_equal, collect_rows, read_table_rows
from tillworks.llm.neighbours import (
    CrossPolytopeLSH,
    NeighbourSearchConfig,
    hadamard_transform,
    nearest_neighbours,
)
from tillworks.llm.queries import similar_embeddings

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: np.ndarray, query_stride: int, k: int
) -> list[tuple]:
    results = []
    for query_id in range(0, len(vectors), query_stride):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of ground-truth neighbour pairs retrieved with an identical score."""
    assert len(actual) == len(expected)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def run_neighbour_search(
    spark, vectors: np.ndarray, query_stride: int, config: NeighbourSearchConfig
) -> list[tuple]:
    vectors_df = spark.createDataFrame([*enumerate(vectors.tolist())], VECTORS_SCHEMA)
    return collect_rows(
        nearest_neighbours(
            vectors_df, vectors_df.filter(f"vec_id % {query_stride} = 0"), 10, config
        )
    )


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_recall_on_sample_embeddings(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = sorted(
        read_table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_neighbours(
        np.array([row["embedding"] for row in rows]), 20, 20
    )
    assert recall(collect_rows(similar_embeddings(spark, data_dir)), expected) >= 0.93


def test_recall_with_varying_norms_and_held_out_queries(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 20)) * rng.lognormal(0, 0.5, (3000, 1))
    actual = run_neighbour_search(
        spark,
        vectors,
        5,
        NeighbourSearchConfig(tables=6, bucket_rows=20, tuning_queries=100),
    )
    assert recall(actual, brute_force_neighbours(vectors, 5, 10)) >= 0.9


def test_tiling_skewed_bucket_preserves_results_and_breaks_ties_by_lowest_id(
    spark, cluster_like
):
    vectors = np.random.default_rng(2).normal(size=(900, 8))
    vectors[::3] = 5.1
    tiled, untiled = (
        run_neighbour_search(
            spark, vectors, 2, NeighbourSearchConfig(tables=3, tile=tile_size)
        )
        for tile_size in (70, 10**4)
    )
    assert sorted(tiled) == sorted(untiled)
    assert {row for row in brute_force_neighbours(vectors, 6, 10)} <= set(tiled)


def test_outlier_query_returns_k_neighbours(spark):
    vectors = 1 + np.random.default_rng(5).normal(0, 0.01, (400, 16))
    vectors[0] *= -1
    assert (
        recall(
            run_neighbour_search(spark, vectors, 4, NeighbourSearchConfig()),
            brute_force_neighbours(vectors, 4, 10),
        )
        >= 0.9
    )


def test_handles_invalid_vectors_duplicate_ids_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [4.0]),
    ]
    vectors_df = corpus.with_conflicting_columns(
        spark.createDataFrame([*rows, (3, [-1.0, -1.0, 7.0])], VECTORS_SCHEMA)
    )
    expected = [
        (1, 1, 2, 3.0),
        (1, 2, 3, -3.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3.0),
        (3, 1, 1, -3.0),
        (3, 2, 2, -3.0),
    ]
    assert_rows_equal(nearest_neighbours(vectors_df, vectors_df, 20), expected)
    assert nearest_neighbours(vectors_df.limit(0), vectors_df, 20).isEmpty()
    assert nearest_neighbours(vectors_df, vectors_df.limit(0), 20).isEmpty()


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    column_vectors = np.random.default_rng(3).normal(size=(16, 5))
    assert np.allclose(hadamard_transform(column_vectors), matrix @ column_vectors)


def test_probes_start_at_query_bucket_and_visit_each_bucket_once():
    lsh = CrossPolytopeLSH(dimensions=10, buckets=200, tables=2, seed=0)
    vectors = np.random.default_rng(4).normal(size=(50, 10))
    probed_buckets = lsh.probe(vectors, lsh.buckets)
    assert (probed_buckets[:, :, :1] == lsh.probe(1000 * vectors, 1)).all()
    assert (np.sort(probed_buckets.reshape(50, -1)) == np.arange(2 * lsh.buckets)).all()
