"""Chain seed matches between two texts and align the texts along a chain. Positions and lengths are in words."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

# Stop extending an alignment after this many consecutive edits without a score improvement.
MAX_LOOKAHEAD_EDITS = 8
# The score can only improve if two consecutive words match within this many words.
LOOKAHEAD_WORDS = 2 * MAX_LOOKAHEAD_EDITS + 2
# Prevents rounding errors from rejecting a passage that is exactly at the minimum identity.
ROUNDING_TOLERANCE = 1e-6


class Anchor(NamedTuple):
    """An exact match of `length` words at `start` in the text and `source_start` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    start: int
    end: int
    edits: int


class FenwickMax:
    """Fenwick tree for prefix maximums, with O(log n) updates and queries."""

    def __init__(self, size: int, min_value):
        self._least = min_value
        self._tree = [min_value] * (size + 1)

    def raise_to(self, index: int, value) -> None:
        node = index + 1
        while node < len(self._tree):
            self._tree[node] = max(self._tree[node], value)
            node += node & -node

    def greatest_of_first(self, count: int):
        best = self._least
        while count:
            best = max(best, self._tree[count])
            count &= count - 1
        return best


def build_anchors(matches: Sequence[tuple[int, int]], seed_words: int) -> list[Anchor]:
    """Merge overlapping or adjacent seed matches on the same diagonal. `matches` must be sorted by text position."""
    return merge_runs(
        Anchor(start, source_start, seed_words) for start, source_start in matches
    )


def merge_runs(runs: Iterable[Anchor]) -> list[Anchor]:
    """Merge matches of any length, using the same rules as `build_anchors`."""
    anchors: list[Anchor] = []
    for run in runs:
        prev = anchors[-1] if anchors else None
        if (
            prev
            and run.start - prev.start == run.source_start - prev.source_start
            and run.start <= prev.end
        ):
            anchors[-1] = Anchor(prev.start, prev.source_start, run.end - prev.start)
        else:
            anchors.append(run)
    return anchors


def collinear_chains(
    anchors: list[Anchor], seed_words: int, gap_cost: float
) -> list[list[Anchor]]:
    """Group anchors into chains that advance in both texts, best first. Each anchor belongs to exactly one chain.

    A chain's score is its total anchor length minus `gap_cost` per word skipped in either text. The gap penalty
    separates into one term per anchor, so the best predecessor is a prefix maximum over source positions.
    """
    last_seed_starts = sorted({anchor.source_end - seed_words for anchor in anchors})
    tree = FenwickMax(len(last_seed_starts), (float("-inf"), -1))
    scores, predecessors = [], []
    for index, anchor in enumerate(anchors):
        prefix_max, predecessor = tree.greatest_of_first(
            bisect_left(last_seed_starts, anchor.source_start)
        )
        gain = prefix_max - gap_cost * (anchor.start + anchor.source_start)
        scores.append(anchor.length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)
        slot = bisect_right(last_seed_starts, anchor.source_end - seed_words) - 1
        tree.raise_to(
            slot, (scores[-1] + gap_cost * (anchor.end + anchor.source_end), index)
        )

    chains, visited = [], {-1}
    for index in sorted(range(len(anchors)), key=lambda i: -scores[i]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    chain: list[Anchor],
    text: Sequence,
    source,
    max_extension: int,
    min_identity: float,
    min_words: int,
) -> Iterator[Alignment]:
    """Yield the spans of `text` that align to the source along a chain with at least `min_identity` word identity.

    A gap between anchors is bridged if its edits fit the edit budget of a `min_words` passage, or the budget that the
    next anchor adds. At other gaps, and at both ends, the alignment is extended by up to `max_extension` words.
    `source` only needs to support slices within that distance of the anchors.
    """
    max_edit_rate = 1 - min_identity

    def extend_left(anchor: Anchor) -> list[tuple[int, int]]:
        before = text[max(anchor.start - max_extension, 0) : anchor.start]
        source_before = source[
            max(anchor.source_start - max_extension, 0) : anchor.source_start
        ]
        return [
            (anchor.start - length, -edits)
            for length, edits in _iter_extensions(before[::-1], source_before[::-1])
        ][::-1]

    def extend_right(anchor: Anchor, edits: int) -> list[tuple[int, int]]:
        after = text[anchor.end : anchor.end + max_extension]
        source_after = source[anchor.source_end : anchor.source_end + max_extension]
        return [
            (anchor.end + length, edits + new_edits)
            for length, new_edits in _iter_extensions(after, source_after)
        ]

    def count_gap_edits(prev: Anchor, anchor: Anchor) -> int | None:
        overlap = max(prev.end - anchor.start, prev.source_end - anchor.source_start, 0)
        gap = slice(prev.end, anchor.start + overlap)
        source_gap = slice(prev.source_end, anchor.source_start + overlap)
        if (
            max(gap.stop - gap.start, source_gap.stop - source_gap.start)
            > 2 * max_extension
        ):
            return None
        budget = min(
            int((anchor.end - prev.end) * max_edit_rate), 2 * MAX_LOOKAHEAD_EDITS
        )
        return edit_distance(
            text[gap],
            source[source_gap],
            max(budget, int(min_words * max_edit_rate + ROUNDING_TOLERANCE)),
        )

    starts, ends, edits = extend_left(chain[0]), [], 0
    for prev, anchor in pairwise(chain):
        gap_edits = count_gap_edits(prev, anchor)
        if gap_edits is None:
            yield from _maximal_alignments(
                starts, ends + extend_right(prev, edits), max_edit_rate, min_words
            )
            starts, ends, edits = extend_left(anchor), [], 0
        else:
            ends.append((prev.end, edits))
            edits += gap_edits
            starts.append((anchor.start, edits))
    yield from _maximal_alignments(
        starts, ends + extend_right(chain[-1], edits), max_edit_rate, min_words
    )


def _maximal_alignments(
    starts: list[tuple[int, int]],
    ends: list[tuple[int, int]],
    max_edit_rate: float,
    min_words: int,
) -> list[Alignment]:
    """Return the maximal spans with at most `max_edit_rate` edits per word.

    `starts` and `ends` hold (position, cumulative edits) pairs. The union of two overlapping spans exceeds the edit
    rate, so each is kept only if it has at least `min_words` words on its own.
    """
    max_slack = [
        *accumulate((end * max_edit_rate - edits for end, edits in reversed(ends)), max)
    ]
    alignments, max_end = [], 0
    for start, start_edits in starts:
        num_skipped = bisect_left(
            max_slack, start * max_edit_rate - start_edits - ROUNDING_TOLERANCE
        )
        if num_skipped < len(ends):
            end, edits = ends[-1 - num_skipped]
            if end > max(start, max_end):
                max_end = end
                alignments.append(Alignment(start, end, edits - start_edits))
    overlapping = {
        span
        for pair in pairwise(alignments)
        if pair[1].start <= pair[0].end
        for span in pair
    }
    return [
        span
        for span in alignments
        if span.end - span.start >= min_words or span not in overlapping
    ]


def edit_distance(words: Sequence, source: Sequence, max_edits: int) -> int | None:
    """Return the word-level Levenshtein distance, or None if it exceeds `max_edits`."""
    if abs(len(words) - len(source)) > max_edits:
        return None
    for edits, front in zip(
        range(max_edits + 1), _wavefronts(words, source), strict=False
    ):
        if front.get(len(source) - len(words)) == len(words):
            return edits
    return None


def _iter_extensions(words: Sequence, source: Sequence) -> Iterator[tuple[int, int]]:
    """Yield (length, edits) for prefix alignments of `words` to `source`. Each adds more matches than edits."""
    best_score, best_edits = -1, 0
    for edits, front in enumerate(_wavefronts(words, source)):
        span, length = max(
            (pos + max(diagonal, 0), pos) for diagonal, pos in front.items()
        )
        if span - 2 * edits > best_score:
            best_score, best_edits = span - 2 * edits, edits
            yield length, edits
        if length == len(words) or edits - best_edits >= MAX_LOOKAHEAD_EDITS:
            break
        # An edit only improves the score if a run of matches follows shortly, which is rare past the end of a passage.
        lookahead = slice(length, length + LOOKAHEAD_WORDS)
        if edits == 0 and not _has_common_ngram(words[lookahead], source[lookahead], 2):
            break


def _has_common_ngram(words: Sequence, source: Sequence, n: int) -> bool:
    def iter_ngrams(sequence: Sequence) -> Iterator[tuple]:
        return zip(
            *(sequence[offset:] for offset in range(min(n, len(sequence) + 1))),
            strict=False
        )

    return not set(iter_ngrams(words)).isdisjoint(iter_ngrams(source))


def _wavefronts(words: Sequence, source: Sequence) -> Iterator[dict[int, int]]:
    """Yield the furthest position in `words` reachable on each diagonal with 0, 1, 2... edits (Ukkonen, 1985)."""
    front = {0: -1}
    for edits in range(max(len(words), len(source)) + 1):
        prev, front = front, {}
        for diagonal in range(-min(edits, len(words)), min(edits, len(source)) + 1):
            max_pos = min(len(words), len(source) - diagonal)
            candidates = (
                prev.get(diagonal, -2) + 1,
                prev.get(diagonal + 1, -2) + 1,
                prev.get(diagonal - 1, -1),
            )
            pos = min(max(candidates), max_pos)
            while pos < max_pos and words[pos] == source[pos + diagonal]:
                pos += 1
            front[diagonal] = pos
        yield front
