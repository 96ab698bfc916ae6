"""Pack documents into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing. Nearly full
bins are closed. Each remaining bin moves to the parent group as a single item and is packed again with the open bins
of sibling groups, until one group is left. Only ids and sizes pass through the tree; tokens are joined at the end.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    raise_error,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillworks.llm.arrays import lengths_to_bounds, pack_strings
from tillworks.llm.columns import unwrap_rows, wrap_rows
from tillworks.llm.fragments import encode_by_fragment
from tillworks.scratch import materialize

# Token ids are stored as contiguous little-endian unsigned 32-bit integers, the layout that trainers memory-map.
ID_TYPE = np.dtype("<u4")
_BLOCK_BYTES = 32 * 2**20
_FRAGMENTS_PER_CALL = 256


def tokenize(documents: DataFrame, tokenizer_path: str, *, end_id: int) -> DataFrame:
    """Add a binary `ids` column with the token ids of the full `text` followed by `end_id`. Null text counts as empty.

    `tokenizer_path` must point to a byte-level tokenizer from the `tokenizers` library. Special token strings in a text
    are encoded as ordinary text, so a document cannot inject an early end token.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        tokenizer.normalizer
        or not isinstance(pre_tokenizer, ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer.")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_bytes = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        (tokenizer, token_bytes)
    )

    @arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        id_lists = encode_by_fragment(
            texts, partial(_encode_fragments, *tokenizer_broadcast.value), _BLOCK_BYTES
        )
        bounds = id_lists.offsets.to_numpy().astype(np.int64)
        flat_ids = (
            np.insert(id_lists.values.to_numpy(), bounds[1:], end_id)
            .view(np.uint32)
            .astype(ID_TYPE, copy=False)
        )
        return pack_strings(
            flat_ids.view(np.uint8),
            (bounds + np.arange(len(bounds))) * ID_TYPE.itemsize,
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every expression that uses the ids.
    return documents.withColumn("ids", encode_texts.asNondeterministic()("text"))


def _encode_fragments(
    tokenizer: Tokenizer, token_bytes: np.ndarray, fragments: Iterable[str]
) -> pa.ListArray:
    """Encode fragments in batches. Tokens cover the bytes exactly, so their lengths give the fragment boundaries."""
    tokenizer.encode_special_tokens = True

    def encode(batch: tuple[str, ...]) -> pa.ListArray:
        [encoding] = tokenizer.encode_batch_fast(
            [list(batch)], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        fragment_bytes = np.fromiter(map(len, map(str.encode, batch)), np.int64)
        return pa.ListArray.from_arrays(
            np.searchsorted(
                lengths_to_bounds(token_bytes[ids]), lengths_to_bounds(fragment_bytes)
            ),
            ids,
        )

    return pa.chunked_array(
        map(encode, batched(fragments, _FRAGMENTS_PER_CALL)), pa.list_(pa.int32())
    ).combine_chunks()


def split_into_pieces(tokenized_df: DataFrame, capacity: int) -> DataFrame:
    """Split documents into one row per piece, with `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `capacity` tokens are split, and every piece after the first has exactly `capacity`
    tokens. Rows without token ids produce no pieces.
    """
    width = ID_TYPE.itemsize
    num_tokens = (F.length("ids") / width).cast("long")

    def slice_piece(end: Column) -> Column:
        length = least(end, lit(capacity))
        ids = substring(
            "ids",
            ((end - length) * width + 1).cast("int"),
            (length * width).cast("int"),
        )
        return struct(
            (end - length).alias("start"), length.alias("length"), ids.alias("ids")
        )

    ends = when(
        num_tokens > 0,
        sequence(
            (num_tokens - 1) % capacity + 1, num_tokens, lit(capacity).cast("long")
        ),
    )
    pieces_df = tokenized_df.select(
        "doc_id", posexplode(transform(ends, slice_piece)).alias("piece", "cut")
    )
    return pieces_df.select("doc_id", "piece", "cut.*")


def pack_sequences(
    pieces_df: DataFrame,
    capacity: int,
    *,
    fill_threshold: float = 0.99,
    group_items: int = 2**15,
    fan_in: int = 8,
) -> DataFrame:
    """Add `sequence_id` and `offset`, packing rows by `length` into contiguous sequences of at most `capacity` tokens.

    Every row, including duplicates, is placed exactly once. A null length counts as zero, and a length outside
    0..`capacity` raises an error. Each task packs about `group_items` items, and `fan_in` groups pass their underfilled
    bins to one parent.
    """
    if not 2 <= fan_in <= group_items:
        raise ValueError("fan_in must lie between 2 and group_items.")
    length = coalesce(col("length").cast("long"), lit(0))
    size = when(length.between(0, capacity), length).otherwise(
        raise_error(f"A length is outside 0..{capacity}.")
    )
    indexed_df = materialize(
        wrap_rows(pieces_df, item=monotonically_increasing_id(), size=size)
    )
    num_groups = max(1, math.ceil(indexed_df.count() / group_items))
    items_df = indexed_df.select(
        pmod(xxhash64("item"), lit(num_groups)).alias("group"), "item", "size"
    )

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(
            group,
            capacity,
            full_from=math.ceil(fill_threshold * capacity),
            passed_up=group_items // fan_in,
        )

    levels = []
    while True:
        packed_df = items_df.groupBy("group").applyInArrow(
            pack_group, "group long, item long, bin long, offset long, open long"
        )
        levels.append(materialize(packed_df))
        if num_groups == 1:
            break
        num_groups = math.ceil(num_groups / fan_in)
        parent = floor(col("group") / fan_in).alias("group")
        items_df = (
            levels[-1]
            .filter(col("open").isNotNull())
            .select(parent, "item", col("open").alias("size"))
        )
    placed_df = indexed_df.join(reduce(_compose_placements, reversed(levels)), "item")
    return unwrap_rows(placed_df, sequence_id=col("bin"), offset=col("offset"))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated binary `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin it fits in, and return the items' bin ids and offsets.

    A bin's id is the index of its first item.
    """
    free_list: list[tuple[int, int]] = []
    bins, offsets = [], []
    for item, size in enumerate(sizes):
        best_idx = bisect_left(free_list, (size, 0))
        remaining, bin_id = (
            free_list.pop(best_idx) if best_idx < len(free_list) else (capacity, item)
        )
        insort(free_list, (remaining - size, bin_id))
        bins.append(bin_id)
        offsets.append(capacity - remaining)
    return bins, offsets


def _pack_group(
    group: pa.Table, capacity: int, full_from: int, passed_up: int
) -> pa.Table:
    """Pack one group with best-fit decreasing and return each item's `bin` and `offset`.

    Bins with fewer than `full_from` tokens stay open for the parent group, with their size in `open` on their first
    item. If there are more than `passed_up` such bins, only the emptiest stay open and the rest are closed as they are.
    """
    group = group.sort_by([("size", "descending"), ("item", "ascending")])
    sizes = group["size"].to_numpy()
    bins, offsets = best_fit(sizes.tolist(), capacity)
    bin_sizes = np.bincount(bins, sizes, len(sizes)).astype(np.int64)
    used_bins = np.unique(bins)
    emptiest_bins = used_bins[
        np.argsort(bin_sizes[used_bins], kind="stable")[:passed_up]
    ]
    is_open = np.isin(np.arange(len(sizes)), emptiest_bins) & (bin_sizes < full_from)
    placement = {
        "bin": group["item"].take(bins),
        "offset": offsets,
        "open": pa.array(bin_sizes, mask=~is_open),
    }
    return pa.table({"group": group["group"], "item": group["item"], **placement})


def _compose_placements(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Resolve the final bin and offset of each item in `lower` from the placement of its bin in `upper`."""
    parent_df = upper.select(
        col("item").alias("bin"),
        col("bin").alias("outer"),
        col("offset").alias("shift"),
    )
    offset = col("offset") + coalesce("shift", lit(0))
    return lower.join(parent_df, "bin", "left").select(
        "item", coalesce("outer", "bin").alias("bin"), offset.alias("offset")
    )
