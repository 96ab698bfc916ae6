"""Detect near-duplicate documents with SimHash and a range join on a segment-popcount embedding.

Each fingerprint is split into segments, whose popcounts form the coordinates of a point. The Manhattan distance
between two points never exceeds the Hamming distance between their fingerprints, so a range join on the points has no
false negatives. The join assigns the axes round-robin to several grids. Two points within range are at most
`distance // grids` apart in some grid, so each point has one home cell per grid and probes the cells in that radius.

Identical fingerprints are deduplicated first. Oversized cells are subdivided by finer grids over the remaining axes.
Cells that are still too large are split into tiles, and each task returns a spanning forest instead of all its pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.arrays import (
    Words,
    lengths_to_bounds,
    apply_in_blocks,
    concat_ranges,
    batch_slices,
    segment_sums,
)
from tillworks.llm.columns import ROW_COLUMN, document_key, wrap_rows
from tillworks.operators.components import connected_components
from tillworks.operators.lookup import lookup_join
from tillworks.scratch import materialize
from tillworks.session import get_shuffle_partitions

FINGERPRINT_BITS = 64
HASH_SEED = 42
_BLOCK_BYTES = 2**19
_ROWS_PER_CALL = 2**14
_COMPARISON_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class PopcountGrids:
    """Partitioning layout for the range join. It affects performance, not which matches are found.

    Fewer `grids` means more axes per grid, giving fewer false candidates but more probes, which pays off for a large
    corpus. A cell with more than `tile` points is split across tasks or, if it requires less replication,
    subdivided by finer grids up to `refinements` times.
    """

    segment_bits: int = 2
    grids: int = 3
    tile: int = 2048
    refinements: int = 3

    def __post_init__(self):
        if (
            self.segment_bits not in (2, 4, 8, 16)
            or not 1 <= self.grids <= FINGERPRINT_BITS // self.segment_bits
        ):
            raise ValueError(
                "Segments have 2, 4, 8 or 16 bits, and every grid needs at least one of them."
            )

    def embed(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return one row of per-segment popcounts for each fingerprint."""
        segments = fingerprints.view(np.uint64)[:, None] >> self._shifts() & np.uint64(
            2**self.segment_bits - 1
        )
        return np.bitwise_count(segments).astype(np.int64)

    def unary(self, points: np.ndarray) -> np.ndarray:
        """Encode the coordinates in unary, so that Manhattan distance reduces to an XOR and a popcount."""
        return np.bitwise_or.reduce(
            ((1 << points) - 1).astype(np.uint64) << self._shifts(), axis=1
        )

    def cells(
        self, points: np.ndarray, distance: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
        """Yield the grid, row indices, cell ids, and whether those are home cells rather than probed ones."""
        for grid in range(self.grids):
            coordinates = points[:, grid :: self.grids]
            strides = (self.segment_bits + 1) ** np.arange(coordinates.shape[1])
            origin = (0,) * coordinates.shape[1]
            # Only one of two opposite offsets is needed, since either point can probe the other's cell.
            for offset in (
                offset
                for offset in _manhattan_offsets(len(origin), distance // self.grids)
                if offset >= origin
            ):
                shifted = coordinates + offset
                in_bounds = np.flatnonzero(
                    ((shifted >= 0) & (shifted <= self.segment_bits)).all(axis=1)
                )
                yield grid, in_bounds, shifted[
                    in_bounds
                ] @ strides * self.grids + grid, offset == origin

    def finer_grids(self, distance: int) -> Iterator[list[list[int]]]:
        """For each refinement level, yield the axes of each parent grid's subgrids as masks of the `unary` encoding.

        A grid's unused axes are split across `distance + 1` subgrids, so points in range share a cell in at least one.
        """
        axes = [
            (2**self.segment_bits - 1) << shift
            for shift in range(0, FINGERPRINT_BITS, self.segment_bits)
        ]
        unused_axes = [
            sorted(set(axes) - set(axes[grid :: self.grids]))
            for grid in range(self.grids)
        ]
        for _ in range(self.refinements):
            if min(map(len, unused_axes)) <= distance:
                return
            subgrids = [
                [unused[grid :: distance + 1] for grid in range(distance + 1)]
                for unused in unused_axes
            ]
            yield np.array([[*map(sum, grids)] for grids in subgrids], np.uint64).view(
                np.int64
            ).tolist()
            unused_axes = [
                sorted(set(unused) - set(assigned))
                for unused, grids in zip(unused_axes, subgrids, strict=True)
                for assigned in grids
            ]

    def _shifts(self) -> np.ndarray:
        return np.arange(0, FINGERPRINT_BITS, self.segment_bits, dtype=np.uint64)


def _manhattan_offsets(num_axes: int, radius: int) -> list[tuple[int, ...]]:
    """Return all integer vectors with a Manhattan norm of at most `radius`."""
    if num_axes == 0:
        return [()]
    return [
        (first, *rest)
        for first in range(-radius, radius + 1)
        for rest in _manhattan_offsets(num_axes - 1, radius - abs(first))
    ]


def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    layout: PopcountGrids = PopcountGrids(),
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints match if they differ in at most `max_distance` bits. Null, empty and blank texts have fingerprint zero
    and match like any other. Matching uses only the text, not the id; a group of only null ids has a null component id.
    """
    members, representatives = _fingerprint_and_group(
        documents, shingle_words, max_distance, layout
    )
    grouped = lookup_join(members, representatives, "fingerprint", "inner")
    return grouped.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    layout: PopcountGrids = PopcountGrids(),
) -> DataFrame:
    """Keep exactly one row from each of the `near_duplicate_groups`, choosing the smallest id with nulls last."""
    _, representatives = _fingerprint_and_group(
        documents, shingle_words, max_distance, layout
    )
    keyed = wrap_rows(documents, key=document_key())
    return (
        keyed.dropDuplicates(["key"])
        .join(representatives.select("first.key").distinct(), "key")
        .select(f"{ROW_COLUMN}.*")
    )


def _fingerprint_and_group(
    documents: DataFrame, shingle_words: int, max_distance: int, layout: PopcountGrids
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted rows and, per fingerprint, the key and id of its group's representative (`first`)."""
    fingerprint_column = fingerprint(col("text"), shingle_words).alias("fingerprint")
    members = materialize(
        documents.select(document_key().alias("key"), "doc_id", fingerprint_column)
    )
    distinct_fingerprints = materialize(
        members.groupBy("fingerprint").agg(
            F.min(struct("key", "doc_id")).alias("first")
        )
    )
    components = connected_components(
        fingerprint_links(distinct_fingerprints, max_distance, layout)
    )
    linked = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    leaders = linked.groupBy("component").agg(F.min("first").alias("leader"))
    with_leaders = lookup_join(linked.drop("first"), leaders, "component", "inner")
    representatives = distinct_fingerprints.join(
        with_leaders, "fingerprint", "left"
    ).select("fingerprint", coalesce("leader", "first").alias("first"))
    return members, representatives


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash as a long, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` is a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return apply_in_blocks(
            partial(_compute_fingerprints, shingle_words=shingle_words),
            texts,
            _BLOCK_BYTES,
        )

    return simhash(text)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts)
    word_counts = np.diff(words.text_bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(words.text_bounds[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    word_bytes = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(
        words.bounds[starts].tolist(), (words.bounds[ends] - 1).tolist(), strict=True
    )
    hashes = np.array(
        [digest(word_bytes[start:end], HASH_SEED) for start, end in spans], np.uint64
    )
    bounds = lengths_to_bounds(shingle_counts)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(FINGERPRINT_BITS):
        votes = segment_sums(hashes.view(np.int64) >> bit & 1, bounds)
        fingerprints |= (2 * votes > shingle_counts).astype(np.int64) << bit
    return pa.array(fingerprints)


def fingerprint_links(
    distinct_fingerprints: DataFrame, max_distance: int, layout: PopcountGrids
) -> DataFrame:
    """Return (`node`, `other`) edges that transitively connect all fingerprints at most `max_distance` bits apart."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            points = layout.embed(fingerprints)
            unary = layout.unary(points).view(np.int64)
            for grid, rows, cells, is_home_cell in layout.cells(points, max_distance):
                columns = [
                    np.full(len(rows), grid),
                    cells,
                    fingerprints[rows],
                    unary[rows],
                    np.full(len(rows), is_home_cell),
                ]
                yield pa.record_batch(
                    columns, ["grid", "cell", "point", "unary", "resident"]
                )

    def link_tiles(entries: pa.Table) -> pa.Table:
        return _link_within_tiles(entries, max_distance, layout)

    num_partitions = get_shuffle_partitions(distinct_fingerprints.sparkSession)
    repartitioned = distinct_fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    entries = repartitioned.mapInArrow(
        assign_cells, "grid long, cell long, point long, unary long, resident boolean"
    )
    with_sizes, extra_rows = _split_skewed_cells(entries, max_distance, layout)
    num_salts = coalesce(ceil(col("crowd") / layout.tile), lit(1))
    salt = pmod(xxhash64("point"), num_salts)
    other_salt = col("other_part")
    tiled = with_sizes.withColumn(
        "other_part", explode(sequence(lit(0), num_salts - 1))
    ).select(
        "cell",
        (least(salt, other_salt) * num_salts + greatest(salt, other_salt)).alias(
            "tile"
        ),
        "point",
        "resident",
    )
    # Most cells contain only a few points, so batch many cells into each UDF call.
    cells_per_point = (
        layout.grids
        * len(
            _manhattan_offsets(
                FINGERPRINT_BITS // layout.segment_bits // layout.grids,
                max_distance // layout.grids,
            )
        )
        / 2
    )
    num_buckets = max(
        1,
        math.ceil(
            (distinct_fingerprints.count() * cells_per_point + extra_rows)
            / _ROWS_PER_CALL
        ),
    )
    bucketed = tiled.withColumn(
        "bundle", pmod(xxhash64("cell", "tile"), lit(num_buckets))
    )
    return (
        bucketed.repartition(num_partitions, "bundle")
        .groupBy("bundle")
        .applyInArrow(link_tiles, "node long, other long")
    )


def _split_skewed_cells(
    entries: DataFrame, max_distance: int, layout: PopcountGrids
) -> tuple[DataFrame, int]:
    """Reassign entries in oversized cells to finer ones, adding the size (`crowd`) of cells larger than one tile.

    Return the entries and an estimate of the number of rows that the skewed cells produce.
    """
    replication_factor = max_distance + 1
    cell_size = col("crowd")
    finalized, extra_rows = [], 0
    for masks in (*layout.finer_grids(max_distance), None):
        skewed_cells = materialize(
            entries.groupBy("cell")
            .agg(count("*").alias("crowd"))
            .filter(cell_size > layout.tile)
        )
        needs_refinement = (cell_size > replication_factor * layout.tile).eqNullSafe(
            True
        ) & lit(masks is not None)
        rows_per_cell = cell_size * when(
            needs_refinement, replication_factor
        ).otherwise(cell_size / layout.tile)
        num_to_refine, level_rows = skewed_cells.agg(
            count_if(needs_refinement), F.sum(rows_per_cell)
        ).first()
        with_sizes = lookup_join(entries, skewed_cells, "cell")
        extra_rows = extra_rows + int(level_rows or 0)
        finalized.append(with_sizes.filter(~needs_refinement))
        if not num_to_refine:
            break
        subgrids = posexplode(lit(masks)[col("grid").cast("int")]).alias("nth", "mask")
        refined_columns = {
            "grid": col("grid") * replication_factor + col("nth"),
            "cell": xxhash64("cell", "nth", expr("unary & mask")),
        }
        entries = materialize(
            with_sizes.filter(needs_refinement)
            .select("*", subgrids)
            .withColumns(refined_columns)
            .select(entries.columns)
        )
    return reduce(DataFrame.unionByName, finalized), extra_rows


def _link_within_tiles(
    entries: pa.Table, max_distance: int, layout: PopcountGrids
) -> pa.Table:
    """Return a spanning forest of the matching fingerprints within each tile.

    Each home-cell entry is compared with the later home-cell entries and all probes in its tile. Candidates are
    filtered by the Manhattan lower bound, then by exact Hamming distance.
    """
    entries = entries.sort_by(
        [("cell", "ascending"), ("tile", "ascending"), ("resident", "descending")]
    )
    cell, tile, fingerprints = (
        entries[name].to_numpy() for name in ("cell", "tile", "point")
    )
    tile_ends = np.flatnonzero(np.diff(cell, append=-1) | np.diff(tile, append=-1)) + 1
    home_rows = np.flatnonzero(entries["resident"].to_numpy())
    pair_counts = (
        tile_ends[np.searchsorted(tile_ends, home_rows, "right")] - home_rows - 1
    )
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    points = layout.unary(layout.embed(nodes))[node_indices]
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(nodes))
    for span in batch_slices(lengths_to_bounds(pair_counts), _COMPARISON_BATCH_SIZE):
        left = np.repeat(home_rows[span], pair_counts[span])
        right = concat_ranges(home_rows[span] + 1, pair_counts[span])
        in_range = np.bitwise_count(points[left] ^ points[right]) <= max_distance
        left, right = left[in_range], right[in_range]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = _union_roots(
            roots, node_indices[left[is_match]], node_indices[right[is_match]]
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "other": nodes[roots[has_parent]]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of the given node pairs and return each node's root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
