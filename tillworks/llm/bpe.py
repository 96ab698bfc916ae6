"""Byte-level BPE encoding and decoding by merge replay.

Words are encoded in bulk. Each task concatenates the distinct words in its share of the corpus, indexes the positions
of every adjacent token pair, and replays the vocabulary's merges in rank order. Each merge is applied at all its
positions at once and re-indexes only the two neighbouring pairs. No shuffle is required.
"""

import base64
import heapq
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillworks.llm.arrays import (
    pack_strings,
    apply_in_blocks,
    list_bounds,
    unpack_strings,
)
from tillworks.llm.fragments import SPLIT_PATTERN, encode_by_fragment, concat_lists

MAX_VOCABULARY = 2**20
DECODE_BATCH_SIZE = 2**20
_SPLIT_BATCH_SIZE = 2**9
_NO_MERGE = np.iinfo(np.int32).max
# Sentinel token ids: a word boundary, and a byte that was merged into the token to its left.
_WALL, _MERGED_AWAY = -1, -2


class Vocabulary(NamedTuple):
    """Tokens indexed by rank, which is also their id. Two tokens can merge if their concatenation is a token."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        if not all(0 <= rank < MAX_VOCABULARY for rank in ranks.values()):
            raise ValueError(
                f"Every task holds the vocabulary, so ranks must lie below {MAX_VOCABULARY}."
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, pair_ranks = zip(
            *merges, (np.iinfo(np.int64).max, _NO_MERGE), strict=True
        )
        return cls(
            pa.array(
                [by_rank.get(rank) for rank in range(max(by_rank) + 1)],
                pa.large_binary(),
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            np.array(pairs),
            np.array(pair_ranks, np.int32),
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[indices] == pairs, self.pair_ranks[indices], _NO_MERGE
        )

    def spell(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. A null list is treated as empty; a null or unknown id becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        data, token_bounds = unpack_strings(
            self.tokens.take(valid_ids).fill_null("\ufffd".encode())
        )
        return pack_strings(data, token_bounds[list_bounds(id_lists)])


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `ids`, the token ids of each full `text`. No special tokens are used; a null or empty text yields no ids."""
    return documents.withColumn("ids", token_ids(col("text"), vocabulary))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded`, the bytes of `ids`. A null list is treated as empty; a null or unknown id becomes U+FFFD."""

    @arrow_udf("binary")
    def token_bytes(id_lists: pa.Array) -> pa.Array:
        return apply_in_blocks(vocabulary.spell, id_lists, DECODE_BATCH_SIZE)

    return df.withColumn("decoded", token_bytes("ids"))


def token_ids(
    text: Column, vocabulary: Vocabulary, replay_bytes: int = 8 * 2**20
) -> Column:
    """Encode `text` to token ids, about `replay_bytes` at a time. Larger values are faster but use more memory."""

    @arrow_udf("array<int>")
    def replay_merges(texts: pa.Array) -> pa.Array:
        return encode_by_fragment(
            texts, partial(encode_strings, vocabulary=vocabulary), replay_bytes
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every expression that uses the ids.
    return replay_merges.asNondeterministic()(text)


def encode_strings(strings: Iterable[str], vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each string, using a single merge replay over the distinct words."""
    word_batches = batched(
        map(regex.compile(SPLIT_PATTERN).findall, strings), _SPLIT_BATCH_SIZE
    )
    word_lists = pa.chunked_array(
        word_batches, pa.list_(pa.large_binary())
    ).combine_chunks()
    words = word_lists.values.dictionary_encode()
    return concat_lists(
        _MergeReplay(words.dictionary, vocabulary).run().take(words.indices),
        word_lists.offsets,
    )


class _PairIndex:
    """Inverted index from each mergeable pair, keyed by merge rank, to its start positions."""

    def __init__(self, size: int):
        self._rank_at = np.full(size, _NO_MERGE, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []

    def put(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._rank_at[positions] = ranks
        order = np.argsort(ranks)[: np.count_nonzero(ranks != _NO_MERGE)]
        positions, ranks = positions[order], ranks[order]
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(ranks, prepend=-1)).tolist(), len(ranks)]
        ):
            rank = int(ranks[start])
            if rank not in self._postings:
                heapq.heappush(self._due, rank)
            self._postings.setdefault(rank, []).append(positions[start:end])

    def remove(self, positions: np.ndarray) -> None:
        self._rank_at[positions] = _NO_MERGE

    def lowest_first(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank and its positions until the index is empty, skipping stale entries."""
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.concatenate(self._postings.pop(rank))
            positions = np.sort(positions[self._rank_at[positions] == rank])
            if len(positions):
                yield rank, positions[np.diff(positions, prepend=-1) > 0]


class _MergeReplay:
    """Applies BPE merges to words stored as one doubly linked list of tokens, with sentinels around each word."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, bounds = unpack_strings(words)
        # A word that is in the vocabulary maps directly to its token, even if no sequence of merges produces it.
        word_ids = pc.index_in(words, vocabulary.tokens).fill_null(-1).to_numpy()
        initial_ids = np.where(
            np.repeat(word_ids >= 0, np.diff(bounds)),
            _MERGED_AWAY,
            vocabulary.byte_ids[data],
        )
        initial_ids[bounds[:-1][word_ids >= 0]] = word_ids[word_ids >= 0]
        self.vocabulary = vocabulary
        self.lowest_use = np.full(len(vocabulary.tokens), _NO_MERGE, np.int32)
        for side in np.divmod(vocabulary.pairs[:-1], 2**32):
            np.minimum.at(self.lowest_use, side, vocabulary.pair_ranks[:-1])
        self.token = np.insert(initial_ids, bounds, _WALL)
        self.walls = bounds + np.arange(len(bounds))
        positions = np.arange(len(self.token), dtype=np.int32)
        self.previous = positions - 1
        self.next = positions + 1
        self.index = _PairIndex(len(positions))
        self._index_pairs(positions[:-1])

    def run(self) -> pa.ListArray:
        for rank, candidates in self.index.lowest_first():
            positions = self._without_overlaps(candidates)
            if self.lowest_use[rank] < rank and self._opens_lower_rank(positions, rank):
                self.index.put(candidates, np.full(len(candidates), rank))
                positions = positions[
                    np.diff(np.searchsorted(self.walls, positions), prepend=-1) > 0
                ]
            self._merge(positions, rank)
        remaining = np.flatnonzero(self.token >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(remaining, self.walls), self.token[remaining]
        )

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.next[positions]
        self.token[positions], self.token[right_positions] = rank, _MERGED_AWAY
        self.next[positions] = self.next[right_positions]
        self.previous[self.next[positions]] = positions
        self.index.remove(right_positions)
        self._index_pairs(np.concatenate([self.previous[positions], positions]))

    def _index_pairs(self, starts: np.ndarray) -> None:
        self.index.put(
            starts,
            self.vocabulary.merge_ranks(
                self.token[starts], self.token[self.next[starts]]
            ),
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs. In a run such as 'aaaaa', only every other pair merges, starting from the left."""
        indices = np.arange(len(positions))
        overlaps = np.concatenate([[False], self.next[positions[:-1]] == positions[1:]])
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

    def _opens_lower_rank(self, positions: np.ndarray, rank: int) -> bool:
        """Check whether the new token enables a lower-ranked merge, which only a hand-edited vocabulary allows.

        That merge takes priority over the word's remaining positions, so they must then be merged one at a time.
        """
        merged = np.full(len(positions) + 1, rank)
        left = np.append(self.token[self.previous[positions]], rank)
        right = np.append(self.token[self.next[self.next[positions]]], rank)
        return (
            self.vocabulary.merge_ranks(
                np.append(left, merged), np.append(merged, right)
            ).min()
            < rank
        )
