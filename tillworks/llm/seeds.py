"""Find the first occurrence of each seed (word n-gram) in the corpus.

There is one seed per word, too many for a row each, so texts are batched into blocks and seeds are shuffled in packed
parcels. A block sends one lookup per distinct seed to that seed's hash bucket, so frequent seeds do not cause skew.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    explode,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.types import ArrayType, ShortType, StructField, StructType

from tillworks.llm.arrays import (
    Words,
    lengths_to_bounds,
    concat_ranges,
    batch_slices,
    unpack_strings,
    window_hashes,
)
from tillworks.llm.chaining import LOOKAHEAD_WORDS, Anchor
from tillworks.llm.parcels import (
    PARCEL_SCHEMA,
    RangeRouter,
    sort_records,
    stable_sort,
    deserialize_parcels,
)
from tillworks.operators.lookup import lookup_join
from tillworks.scratch import Intermediate, compute_in_passes, materialize

WORD_HASH_DTYPE = np.dtype(np.uint32)
_TEXT_BYTES = 2**18
_BLOCK_WORDS = 2**19
# Seeds take more space than their texts, so they are split into this many partitions and shuffled sequentially.
_NUM_SEED_PARTITIONS = 3
# Spurious matches grow superlinearly. A pass checks one per this many words, using about as much disk as the words do.
_WORDS_PER_UNCERTAIN_PAIR = 100
# Smaller corpora get the same scratch space budget as a corpus of this many words.
_SMALL_CORPUS_WORDS = 2**25
# Exclusive upper bound on seed hashes, so that every hash fits in a signed long.
_SEED_HASH_LIMIT = 2**63


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the word hashes of all texts, and each text's bounds within it."""
    hashes, lengths = [], []
    for span in batch_slices(unpack_strings(texts)[1], _TEXT_BYTES):
        words = Words.of(texts[span])
        hashes.append(words.hashes().astype(WORD_HASH_DTYPE))
        lengths.append(np.diff(words.text_bounds))
    return np.concatenate(hashes), lengths_to_bounds(np.concatenate(lengths))


def build_word_blocks(texts: DataFrame) -> DataFrame:
    """Batch distinct texts into blocks of sorted `keys`, hashed `words` and text `lengths` in words.

    Texts get ids in key order, and `block` is the id of a block's first text. Materialize the result before use.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _deduplicate_sorted_batches(batches):
            words, text_bounds = word_hashes(batch["text"])
            for span in batch_slices(text_bounds, _BLOCK_WORDS):
                bounds = text_bounds[span.start : span.stop + 1]
                list_offsets = [0, len(bounds) - 1]
                yield pa.record_batch(
                    {
                        "block": batch["number"][span][:1],
                        "keys": pa.ListArray.from_arrays(
                            list_offsets, batch["key"][span]
                        ),
                        "lengths": pa.ListArray.from_arrays(
                            list_offsets, np.diff(bounds)
                        ),
                        "words": [words[bounds[0] : bounds[-1]].tobytes()],
                    }
                )

    numbered = (
        texts.select("key", "text")
        .orderBy("key")
        .withColumn("number", monotonically_increasing_id())
    )
    key_type = texts.schema["key"].dataType.simpleString()
    return numbered.mapInArrow(
        build_blocks,
        f"block long, keys array<{key_type}>, lengths array<long>, words binary",
    )


def _deduplicate_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the first row for each `key`. The input must be sorted by `key`."""
    keys = [None]
    for batch in batches:
        keys = [keys[-1], *batch["key"].to_pylist()]
        is_new = [key != previous for previous, key in pairwise(keys)]
        if any(is_new):
            yield batch if all(is_new) else batch.filter(pa.array(is_new))


def count_words(blocks: DataFrame) -> int:
    return (
        blocks.select(explode("lengths").alias("length"))
        .agg(F.sum("length"))
        .first()[0]
        or 0
    )


def passes_for(rows: int, words: int, words_per_row: int) -> int:
    """Return the number of passes needed for each to process at most one row per `words_per_row` corpus words."""
    return rows * words_per_row // max(words, _SMALL_CORPUS_WORDS) + 1


def find_shared_anchors(
    blocks: DataFrame,
    seed_words: int,
    min_seeds: int = 1,
    window_radius: int = 0,
    min_words: int = 0,
) -> DataFrame:
    """Return the `anchors` between each text's seeds and their first occurrences, per `key` and earlier `source`.

    A seed is kept if at least `min_seeds` seeds within `window_radius` words of it occur in any earlier texts.
    A pair is dropped if it has a single anchor whose context rules out an alignment of `min_words` words.
    """
    num_words = count_words(blocks)
    block_router = RangeRouter(
        sorted(row.block for row in blocks.select("block").collect())
    )
    num_buckets = _NUM_SEED_PARTITIONS * (
        num_words // (_NUM_SEED_PARTITIONS * _BLOCK_WORDS) + 1
    )
    bucket_starts = np.array(
        [_SEED_HASH_LIMIT * bucket // num_buckets for bucket in range(num_buckets)]
    ).reshape(_NUM_SEED_PARTITIONS, -1)
    partition_results = [
        Intermediate(
            _find_first_occurrences(
                blocks,
                seed_words,
                partition,
                RangeRouter(bucket_starts[partition]),
                block_router,
            )
        )
        for partition in range(_NUM_SEED_PARTITIONS)
    ]

    key_type = blocks.schema["keys"].dataType.elementType.simpleString()

    def build_anchors(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_block_anchors(
            block, responses, seed_words, min_seeds, window_radius, min_words
        )

    parcels = reduce(DataFrame.union, (result.rows for result in partition_results))
    cogrouped = blocks.groupBy("block").cogroup(
        parcels.withColumnRenamed("receiver", "block").groupBy("block")
    )
    schema = f"key {key_type}, number long, anchors array<array<int>>, in_doubt boolean, block long, text long"
    pairs = Intermediate(cogrouped.applyInArrow(build_anchors, schema))
    for result in partition_results:
        result.remove()
    exploded_keys = blocks.select("block", posexplode("keys").alias("text", "source"))
    sources = materialize(
        exploded_keys.withColumn("number", col("block") + col("text"))
    )
    accepted = pairs.rows.filter(~col("in_doubt")).select("key", "number", "anchors")
    uncertain = pairs.rows.filter("in_doubt")
    if min_words:
        num_passes = passes_for(uncertain.count(), num_words, _WORDS_PER_UNCERTAIN_PAIR)
        accepted = accepted.union(
            compute_in_passes(
                lambda in_pass: _filter_extensible_pairs(
                    uncertain.filter(in_pass), sources, blocks
                ),
                "key",
                num_passes,
            )
        )
    return lookup_join(
        accepted, sources.select("number", "source"), "number", "inner"
    ).select("key", "source", "anchors")


def _find_first_occurrences(
    blocks: DataFrame,
    seed_words: int,
    partition: int,
    bucket_router: RangeRouter,
    block_router: RangeRouter,
) -> DataFrame:
    """Return parcels with the first occurrence of each block's seeds in `partition` that occur in an earlier block."""

    def emit_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            sender = block_router.rank(block["block"][0].as_py())
            yield from bucket_router.packed(
                sender, _build_seed_lookups(block, seed_words, partition)
            ).to_batches()

    def resolve_lookups(bucket: pa.Table) -> pa.Table:
        return block_router.packed(
            bucket_router.rank(bucket["receiver"][0].as_py()),
            _resolve_seed_lookups(deserialize_parcels(bucket)),
        )

    lookups = bucket_router.relayed(
        blocks.drop("keys").mapInArrow(emit_lookups, PARCEL_SCHEMA)
    )
    return block_router.relayed(
        lookups.groupBy("receiver").applyInArrow(resolve_lookups, PARCEL_SCHEMA)
    )


def _filter_extensible_pairs(
    pairs: DataFrame, sources: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Keep single-anchor pairs that share a word bigram near the anchor. Each source span is looked up once."""

    def add_context_hashes(block: pa.Table, lookups: pa.Table) -> pa.Table:
        context_hashes = _hash_anchor_context(
            block, *(lookups[name].to_numpy() for name in ("text", "start", "length"))
        )
        return lookups.select(passthrough_columns).append_column(
            "flanks", context_hashes
        )

    join_keys = ["number", "source_start", "length"]
    passthrough_columns = ["key", "start", *join_keys]
    text_spans = pairs.withColumns(
        {name: col("anchors")[0][i] for i, name in enumerate(Anchor._fields)}
    )
    source_spans = (
        text_spans.select(join_keys).distinct().join(sources.drop("source"), "number")
    )
    lookups = text_spans.select("block", "text", *passthrough_columns).unionByName(
        source_spans.withColumn("start", col("source_start")), allowMissingColumns=True
    )
    schema = StructType(
        [
            *lookups.select(passthrough_columns).schema,
            StructField("flanks", ArrayType(ShortType())),
        ]
    )
    cogrouped = blocks.drop("keys").groupBy("block").cogroup(lookups.groupBy("block"))
    contexts = materialize(cogrouped.applyInArrow(add_context_hashes, schema))
    source_contexts = contexts.filter(isnull("key")).select(
        *join_keys, col("flanks").alias("source_flanks")
    )
    joined = lookup_join(
        contexts.filter(isnotnull("key")), source_contexts, join_keys, "inner"
    )
    anchors = array(array(*Anchor._fields)).alias("anchors")
    return joined.filter(arrays_overlap("flanks", "source_flanks")).select(
        "key", "number", anchors
    )


def _hash_anchor_context(
    block: pa.Table, text: np.ndarray, start: np.ndarray, length: np.ndarray
) -> pa.Array:
    """Return 16-bit hashes of the bigrams within lookahead of each anchor, inverted on the right to mark the side."""
    bounds = lengths_to_bounds(block["lengths"][0].values.to_numpy())
    hashes = (
        window_hashes(np.frombuffer(block["words"][0].as_buffer(), WORD_HASH_DTYPE), 2)
        >> 48
    ).astype(np.int16)
    anchor_start = bounds[text] + start
    anchor_end = bounds[text] + start + length
    low = np.maximum(anchor_start - LOOKAHEAD_WORDS - 1, bounds[text])
    high = np.minimum(anchor_end + LOOKAHEAD_WORDS + 1, bounds[text + 1])
    counts = np.maximum([anchor_start - low - 1, high - anchor_end - 1], 0)
    indices = concat_ranges(
        np.column_stack([low, anchor_end + len(hashes)]).ravel(), counts.T.ravel()
    )
    return pa.ListArray.from_arrays(
        lengths_to_bounds(counts.sum(axis=0)),
        np.concatenate([hashes, ~hashes])[indices],
    )


def _hash_seeds(
    block: pa.RecordBatch | pa.Table, seed_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seed hash at each word, and the text bounds. Seeds that overrun their text get `_SEED_HASH_LIMIT`."""
    lengths = block["lengths"][0].values.to_numpy()
    bounds = lengths_to_bounds(lengths)
    tail_lengths = np.minimum(lengths, seed_words - 1)
    seeds = window_hashes(
        np.frombuffer(block["words"][0].as_buffer(), WORD_HASH_DTYPE), seed_words
    )
    seeds >>= 1
    seeds[concat_ranges(bounds[1:] - tail_lengths, tail_lengths)] = _SEED_HASH_LIMIT
    return seeds, bounds


def _build_seed_lookups(
    block: pa.RecordBatch, seed_words: int, partition: int
) -> list[np.ndarray]:
    """Return a block's sorted distinct seeds in `partition`, with the text id and offset of each first occurrence."""
    seeds, bounds = _hash_seeds(block, seed_words)
    positions = np.flatnonzero(
        (seeds >= _SEED_HASH_LIMIT * partition // _NUM_SEED_PARTITIONS)
        & (seeds < _SEED_HASH_LIMIT * (partition + 1) // _NUM_SEED_PARTITIONS)
    )
    seeds, order = stable_sort(seeds[positions])
    run_starts = find_run_bounds(seeds)[:-1]
    positions = positions[order[run_starts]]
    text_indices = segment_ids(bounds)[positions].astype(np.int64)
    return [
        seeds[run_starts],
        block["block"][0].as_py() + text_indices,
        positions - bounds[text_indices],
    ]


def _resolve_seed_lookups(lookups: np.ndarray) -> list[np.ndarray]:
    """Return the text id and offset of each duplicate seed and of its first occurrence, sorted by text id."""
    seeds, text_ids, offsets = lookups
    duplicates, originals = _find_duplicate_seeds(seeds)
    return sort_records(
        [
            text_ids[duplicates],
            offsets[duplicates],
            text_ids[originals],
            offsets[originals],
        ]
    )


def _build_block_anchors(
    block: pa.Table,
    parcels: pa.Table,
    seed_words: int,
    min_seeds: int,
    window_radius: int,
    min_words: int,
) -> pa.Table:
    """Merge consecutive matches on a diagonal into (start, source start, length) anchors, per text and source id."""
    seeds, bounds = _hash_seeds(block, seed_words)
    text_indices = segment_ids(bounds)
    first_text_id = block["block"][0].as_py()
    responses = (
        deserialize_parcels(parcels).view(np.int64)
        if len(parcels)
        else np.empty((4, 0), np.int64)
    )
    resolved_positions = bounds[responses[0] - first_text_id] + responses[1]
    duplicates, originals = _find_duplicate_seeds(seeds)

    # A seed's origin is its first occurrence in this block, unless a lookup resolved that to an earlier block.
    origin_ids = np.concatenate(
        [responses[2], text_indices[originals].astype(np.int64) + first_text_id]
    )
    origin_offsets = np.concatenate(
        [responses[3], originals - bounds[text_indices[originals]]]
    )
    origin_indices = np.full(len(seeds), -1, np.int32)
    origin_indices[originals] = np.arange(len(resolved_positions), len(origin_ids))
    origin_indices[resolved_positions] = np.arange(len(resolved_positions))
    origin_indices[duplicates] = origin_indices[originals]
    hits = np.flatnonzero(origin_indices >= 0)
    hits = hits[origin_ids[origin_indices[hits]] - first_text_id != text_indices[hits]]

    low = np.maximum(hits - window_radius, bounds[text_indices[hits]])
    high = np.minimum(hits + window_radius + 1, bounds[text_indices[hits] + 1])
    hits = hits[np.searchsorted(hits, high) - np.searchsorted(hits, low) >= min_seeds]
    text_indices = text_indices[hits].astype(np.int64)
    source_ids = origin_ids[origin_indices[hits]]
    source_offsets = origin_offsets[origin_indices[hits]]
    offsets = hits - bounds[text_indices]

    run_bounds = find_run_bounds(
        text_indices,
        source_ids,
        offsets - source_offsets,
        offsets - np.arange(len(hits)),
    )
    order = np.lexsort((source_ids[run_bounds[:-1]], text_indices[run_bounds[:-1]]))
    run_starts = run_bounds[order]
    lengths = np.diff(run_bounds)[order] + seed_words - 1
    fields = np.column_stack(
        [offsets[run_starts], source_offsets[run_starts], lengths]
    ).astype(np.int32)
    anchors = pa.ListArray.from_arrays(
        np.arange(len(fields) + 1) * fields.shape[1], fields.ravel()
    )
    pair_bounds = find_run_bounds(text_indices[run_starts], source_ids[run_starts])
    run_starts = run_starts[pair_bounds[:-1]]
    lengths = lengths[pair_bounds[:-1]]
    # Without a matching bigram nearby, an anchor can be extended by at most one word on each side.
    is_uncertain = (np.diff(pair_bounds) == 1) & (lengths + 2 < min_words)
    return pa.table(
        {
            "key": block["keys"][0].values.take(text_indices[run_starts]),
            "number": source_ids[run_starts],
            "anchors": pa.ListArray.from_arrays(pair_bounds, anchors),
            "in_doubt": is_uncertain,
            "block": pa.repeat(block["block"][0], len(run_starts)),
            "text": text_indices[run_starts],
        }
    )


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def _find_duplicate_seeds(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each duplicate seed and the index of its first occurrence."""
    seeds, order = stable_sort(seeds)
    seeds = seeds[: np.searchsorted(seeds, np.uint64(_SEED_HASH_LIMIT))]
    duplicates = np.flatnonzero(seeds[1:] == seeds[:-1]) + 1
    run_bounds = find_run_bounds(seeds[duplicates])
    return order[duplicates], np.repeat(
        order[duplicates[run_bounds[:-1]] - 1], np.diff(run_bounds)
    )


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_bound)
