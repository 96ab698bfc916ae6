import random
from collections.abc import Iterable

import numpy as np
import pytest
import xxhash

from tests.llm import corpus
from tests.support import assert_rows_equal, read_table_rows
from tillworks.llm.queries import simhash_groups
from tillworks.llm.simhash import PopcountGrids, drop_near_duplicates, fingerprint_links


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups_from_links(
    values: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    groups = {value: frozenset([value]) for value in values}
    for src, dst in edges:
        if dst not in groups[src]:
            merged = groups[src] | groups[dst]
            groups |= dict.fromkeys(merged, merged)
    return groups


def brute_force_groups(values: set[int], max_distance: int) -> dict[int, frozenset]:
    edges = (
        (src, dst)
        for src in values
        for dst in values
        if ((src ^ dst) % 2**64).bit_count() <= max_distance
    )
    return groups_from_links(values, edges)


def test_fingerprints_and_groups_match_brute_force(
    spark, cluster_like, tmp_path, medium_dir
):
    long_text = corpus.random_text(100_000, 1)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(row["text"] for row in read_table_rows(medium_dir, "documents")),
        long_text,
        f"{long_text} more",
    ]
    rows = [
        *enumerate(texts),
        (None, "ONE"),
        (None, "only null ids here"),
        (-3, "two words"),
        (4, "one"),
        (4, "other"),
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = brute_force_groups({value for _, value in fingerprints}, 4)

    def get_min_doc_id(group: frozenset) -> int | None:
        return min(
            (
                doc_id
                for doc_id, value in fingerprints
                if value in group and doc_id is not None
            ),
            default=None,
        )

    assert sum(len(group) > 1 for group in groups.values()) > 2
    result = simhash_groups(
        spark,
        corpus.write_parquet_tables(tmp_path, documents=corpus.documents_table(rows)),
    )
    assert_rows_equal(
        result,
        [
            (doc_id, f"{value:016x}", get_min_doc_id(groups[value]))
            for doc_id, value in fingerprints
        ],
    )


@pytest.mark.parametrize(
    ("distance", "layout"),
    [
        (4, PopcountGrids()),
        (4, PopcountGrids(tile=30, refinements=2)),
        (4, PopcountGrids(tile=10, refinements=0)),
        (4, PopcountGrids(segment_bits=4, grids=2)),
        (3, PopcountGrids(segment_bits=16, grids=1, tile=50)),
        (7, PopcountGrids(grids=4)),
    ],
)
def test_connected_components_match_brute_force_for_every_layout(
    spark, distance, layout
):
    rng = random.Random(2)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for i in range(700):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                range(64), rng.choice([1, distance, distance, distance + 1])
            )
        )
        values.append((values[5] if i % 3 == 0 else rng.choice(values)) ^ flip_mask)
    signed_values = set(np.array(values, np.uint64).view(np.int64).tolist())
    edges = fingerprint_links(
        spark.createDataFrame(
            [(value,) for value in signed_values], "fingerprint long"
        ),
        distance,
        layout,
    )
    assert groups_from_links(signed_values, edges.collect()) == brute_force_groups(
        signed_values, distance
    )


@pytest.mark.parametrize("segment_bits", [2, 4, 8, 16])
def test_manhattan_distance_is_lower_bound_on_hamming_distance(segment_bits):
    layout = PopcountGrids(segment_bits)
    left, right = np.random.default_rng(1).integers(0, 2**64, (2, 1000), np.uint64)
    manhattan = np.abs(layout.embed(left) - layout.embed(right)).sum(axis=1)
    assert (
        manhattan
        == np.bitwise_count(
            layout.unary(layout.embed(left)) ^ layout.unary(layout.embed(right))
        )
    ).all()
    assert (manhattan <= np.bitwise_count(left ^ right)).all()


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = corpus.random_text(3000, 1)
    other_text = corpus.random_text(50, 2)
    duplicates = [(doc_id, text) for doc_id in range(100, 3100)]
    rows = [
        *duplicates,
        (7, f"{text} end"),
        (None, text),
        (8, other_text),
        (8, other_text),
        (9, None),
        (10, " "),
        (None, "alone"),
    ]
    deduplicated = drop_near_duplicates(corpus.documents(spark, rows).repartition(4))
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [(7, f"{text} end"), (8, other_text), (9, None), (None, "alone")],
    )
