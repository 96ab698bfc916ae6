"""Anchors shared by texts and their sources, and the source excerpts needed to align them.

Most anchors are phrases that recur by chance. A vectorized pass extends them for many texts at once, so only those
that can be extended need to be chained and aligned individually.
"""

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    flatten,
    greatest,
    lit,
    sequence,
    transform,
)

from tillworks.llm.arrays import (
    lengths_to_bounds,
    pack_strings,
    list_bounds,
    concat_ranges,
    segment_sums,
    unpack_strings,
)
from tillworks.llm.chaining import MAX_LOOKAHEAD_EDITS, Alignment, Anchor
from tillworks.llm.seeds import (
    WORD_HASH_DTYPE,
    find_run_bounds,
    segment_ids,
    word_hashes,
)

# Sources are shuffled in excerpts of this many words. This also limits how far an alignment extends past its seeds.
EXCERPT_WORDS = 64
EXCERPTS_TYPE = "array<struct<excerpt: int, words: binary>>"
_EXTENSION_BATCH_SIZE = 2**10


def excerpts_around(anchors: Column) -> Column:
    """Return the indices of the source excerpts that contain an anchor, and of the adjacent excerpts."""

    def get_excerpt_range(anchor: Column) -> Column:
        first, last = (
            (pos / EXCERPT_WORDS).cast("int")
            for pos in (anchor[1], anchor[1] + anchor[2])
        )
        return sequence(greatest(first - 1, lit(0)), last + 1)

    return array_distinct(flatten(transform(anchors, get_excerpt_range)))


def cut_out_excerpts(texts: pa.Array, numbers: pa.ListArray) -> pa.Array:
    """Extract each text's excerpts at the indices in `numbers`, as `EXCERPTS_TYPE`. Excerpts past the end are empty."""
    words, bounds = word_hashes(texts)
    text_idx = segment_ids(list_bounds(numbers))
    starts = bounds[text_idx] + numbers.flatten().to_numpy() * EXCERPT_WORDS
    lengths = np.clip(bounds[text_idx + 1] - starts, 0, EXCERPT_WORDS)
    packed = pack_strings(
        words[concat_ranges(starts, lengths)],
        lengths_to_bounds(lengths) * WORD_HASH_DTYPE.itemsize,
    ).cast(pa.binary())
    excerpts = pa.StructArray.from_arrays(
        [numbers.flatten(), packed], ["excerpt", "words"]
    )
    return pa.ListArray.from_arrays(list_bounds(numbers), excerpts)


class Excerpts:
    """Sparse view of a source, sliced by absolute position. `words` holds the excerpts at the ascending `numbers`."""

    def __init__(self, numbers: np.ndarray, words: np.ndarray):
        self._places = {
            number: i * EXCERPT_WORDS for i, number in enumerate(numbers.tolist())
        }
        self._words = words

    def __getitem__(self, span: slice) -> list[int]:
        start = self._places[span.start // EXCERPT_WORDS] + span.start % EXCERPT_WORDS
        return self._words[start : start + span.stop - span.start].tolist()


class Lead(NamedTuple):
    """Anchors for one source and seed length. `alone` maps anchors that no edit can extend to their exact alignment."""

    source: tuple[int, int]
    source_id: int | None
    seed_words: int
    anchors: list[Anchor]
    alone: dict[Anchor, Alignment]
    words: Excerpts


def find_alignment_candidates(
    words: np.ndarray,
    bounds: np.ndarray,
    excerpt_lists: pa.ListArray,
    min_words: int,
    gap_cost: float,
) -> Iterator[tuple[int, Lead]]:
    """Yield (text index, candidate) for each candidate that may align at least `min_words` words, in text order.

    Each record in `excerpt_lists` is an `excerpt` of a `source` with its `words`. One record per source and
    `seed_words` holds the `anchors`.
    """
    text_idx, records = segment_ids(list_bounds(excerpt_lists)), excerpt_lists.flatten()
    group_keys = [
        text_idx,
        *(
            key.to_numpy()
            for key in (*records.field("source").flatten(), records.field("seed_words"))
        ),
    ]
    order = np.lexsort([records.field("excerpt").to_numpy(), *group_keys[::-1]])
    records, group_keys = records.take(order), [key[order] for key in group_keys]
    group_bounds = find_run_bounds(*group_keys)
    numbers = records.field("excerpt").to_numpy()
    data, record_bounds = unpack_strings(records.field("words"))
    source_words = data.view(WORD_HASH_DTYPE)
    record_bounds = record_bounds // WORD_HASH_DTYPE.itemsize

    anchors = (
        records.field("anchors")
        .flatten()
        .flatten()
        .to_numpy()
        .reshape(-1, len(Anchor._fields))
    )
    anchor_bounds = list_bounds(records.field("anchors"))[group_bounds]
    (start, source_start, length), group_idx = anchors.T, segment_ids(
        anchor_bounds
    ).astype(np.int64)
    record_idx = np.searchsorted(
        segment_ids(group_bounds).astype(np.int64) << 32 | numbers,
        group_idx << 32 | source_start // EXCERPT_WORDS,
    )
    pos = bounds[text_idx[record_idx]] + start
    source_pos = record_bounds[record_idx] + source_start % EXCERPT_WORDS
    before = exact_extensions(
        words[::-1],
        len(words) - pos,
        source_words[::-1],
        len(source_words) - source_pos,
    )
    after = exact_extensions(words, pos + length, source_words, source_pos + length)
    max_length = np.minimum(
        bounds[text_idx[record_idx] + 1] - pos,
        record_bounds[group_bounds[group_idx + 1]] - source_pos,
    )
    low = start - np.min([before, start, source_start], axis=0)
    high = start + np.minimum(length + after, max_length)
    is_exact = (before >= 0) & (after >= 0)
    exact_spans = np.column_stack([low, high, np.zeros_like(low)])
    may_align = ~is_exact | (high - low >= min_words)

    # An anchor cannot chain to a later one if the gap penalty cancels its length, even if they overlap in the source.
    gap = start[1:] - start[:-1] - length[:-1] - group_keys[-1][record_idx[1:]]
    may_chain = np.append(
        (group_idx[1:] == group_idx[:-1])
        & (gap_cost * np.maximum(gap, 0) < length[:-1]),
        False,
    )
    for group in np.flatnonzero(
        segment_sums((may_chain | may_align).astype(np.int64), anchor_bounds)
    ).tolist():
        (first, stop), anchor_slice = group_bounds[group : group + 2].tolist(), slice(
            *anchor_bounds[group : group + 2].tolist()
        )
        group_text_idx, *source, seed_words = (int(key[first]) for key in group_keys)
        group_anchors = [*map(Anchor._make, anchors[anchor_slice].tolist())]
        exact_alignments = dict(
            compress(
                zip(
                    group_anchors,
                    map(Alignment._make, exact_spans[anchor_slice].tolist()),
                    strict=True,
                ),
                is_exact[anchor_slice],
            )
        )
        excerpts = Excerpts(
            numbers[first:stop],
            source_words[record_bounds[first] : record_bounds[stop]],
        )
        yield group_text_idx, Lead(
            tuple(source),
            records.field("source_id")[first].as_py(),
            seed_words,
            group_anchors,
            exact_alignments,
            excerpts,
        )


def exact_extensions(
    words: np.ndarray, starts: np.ndarray, source: np.ndarray, source_starts: np.ndarray
) -> np.ndarray:
    """Return the exact match length at each pair of start positions, or -1 if an edit may improve the extension.

    Wavefronts for up to `MAX_LOOKAHEAD_EDITS` edits are computed from per-diagonal match bitmasks. Words from
    neighbouring texts can only add matches, so they are not masked out, and a length may run past the end of its text.
    """
    text_windows = sliding_window_view(np.pad(words, (0, EXCERPT_WORDS)), EXCERPT_WORDS)
    source_windows = sliding_window_view(
        np.pad(source, (MAX_LOOKAHEAD_EDITS, EXCERPT_WORDS + MAX_LOOKAHEAD_EDITS)),
        EXCERPT_WORDS + 2 * MAX_LOOKAHEAD_EDITS,
    )
    batches = (
        slice(offset, offset + _EXTENSION_BATCH_SIZE)
        for offset in range(0, len(starts), _EXTENSION_BATCH_SIZE)
    )
    return np.concatenate(
        [
            _exact_extensions_batch(
                text_windows[starts[batch]], source_windows[source_starts[batch]]
            )
            for batch in batches
        ]
    )


def _exact_extensions_batch(
    text_windows: np.ndarray, source_windows: np.ndarray
) -> np.ndarray:
    def extend_wavefront(front: np.ndarray, edits: int) -> np.ndarray:
        remaining = (
            match_masks[MAX_LOOKAHEAD_EDITS - edits : MAX_LOOKAHEAD_EDITS + edits + 1]
            >> front
        )
        return front + np.bitwise_count(remaining & ~(remaining + 1))

    diagonals = (
        text_windows == source_windows[:, shift : shift + EXCERPT_WORDS]
        for shift in range(2 * MAX_LOOKAHEAD_EDITS + 1)
    )
    match_masks = np.array(
        [np.packbits(is_match, bitorder="little").view("<u8") for is_match in diagonals]
    )
    front = exact_lengths = extend_wavefront(
        np.zeros((1, len(text_windows)), np.uint8), 0
    )
    may_improve = np.zeros(len(text_windows), bool)
    for edits in range(1, MAX_LOOKAHEAD_EDITS + 1):
        prev, front = front, np.zeros((len(front) + 2, len(text_windows)), np.uint8)
        for offset, step in enumerate((1, 1, 0)):
            front_view = front[offset : offset + len(prev)]
            np.maximum(front_view, prev + step, out=front_view)
        front = extend_wavefront(front, edits)
        spans = front + np.arange(-edits, edits + 1).clip(0).astype(np.uint8)[:, None]
        may_improve |= spans.max(axis=0) > exact_lengths[0] + 2 * edits
    return np.where(may_improve, -1, exact_lengths[0].astype(np.int64))
