"""Deduplicate the fragments in a block of texts so that each is tokenized only once.

A byte-level tokenizer splits text into words with a regex and encodes each word independently. Most spaces are
guaranteed split points for that regex, so texts can be pre-split there with vectorized operations. Only the distinct
fragments, about a tenth of the total, then need to be matched and encoded.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tillworks.llm.arrays import SPACE, pack_strings, batch_slices, unpack_strings

# Byte-level BPE pre-tokenization: contractions; letters, digits or symbols after an optional space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [byte > SPACE and byte not in _MULTIBYTE_SPACE_LEAD_BYTES for byte in range(256)]
)
_SPLIT_BATCH_BYTES = 2**20
_DECODE_BATCH_SIZE = 2**12


def encode_by_fragment(
    texts: pa.Array, encode: Callable[[Iterable[str]], pa.ListArray], block_bytes: int
) -> pa.ListArray:
    """Return each text's token ids. `encode` must pre-tokenize with `SPLIT_PATTERN`. A null text yields no ids."""

    def encode_block(block: pa.Array) -> Iterator[pa.ListArray]:
        chunks, bounds = zip(
            *(
                _split_fragments(block[batch])
                for batch in batch_slices(unpack_strings(block)[1], _SPLIT_BATCH_BYTES)
            ),
            strict=True
        )
        fragments = pa.concat_arrays(
            pa.chunked_array(chunks).dictionary_encode().chunks
            or [chunks[0].dictionary_encode()]
        )
        ids = encode(_decode_fragments(fragments.dictionary))
        for start, text_bounds in zip(
            accumulate(map(len, chunks), initial=0), bounds, strict=False
        ):
            yield concat_lists(
                ids.take(fragments.indices[start : start + text_bounds[-1]]),
                text_bounds,
            )

    blocks = (
        texts[block] for block in batch_slices(unpack_strings(texts)[1], block_bytes)
    )
    encoded = pa.concat_arrays(
        [id_lists for block in blocks for id_lists in encode_block(block)]
    )
    # Spark reuses Python workers, so Arrow's memory pool would otherwise retain this memory during later tasks.
    pa.default_memory_pool().release_unused()
    return encoded


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of fragments, and return it with each text's offsets into it."""
    data, text_bounds = unpack_strings(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == SPACE) & _IS_NON_SPACE_LEAD_BYTE[data[1:]]
    is_boundary[text_bounds] = True
    fragment_bounds = np.flatnonzero(is_boundary)
    return pack_strings(data, fragment_bounds), np.searchsorted(
        fragment_bounds, text_bounds
    )


def _decode_fragments(fragments: pa.Array) -> Iterator[str]:
    for start in range(0, len(fragments), _DECODE_BATCH_SIZE):
        batch = fragments[start : start + _DECODE_BATCH_SIZE].to_numpy(
            zero_copy_only=False
        )
        yield from [fragment.decode(errors="replace") for fragment in batch]


def concat_lists(lists: pa.ListArray, bounds: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by `bounds` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)
