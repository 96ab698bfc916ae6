"""Cut passages that repeat an earlier document, exactly or with small edits, by collinear chaining.

1. Every run of `seed_words` words is a seed. They are so short that no passage can be edited to have none in common.
2. Seeds are joined to their first occurrence in the corpus. A passage in a million documents so makes a million
   matches, not all their pairs.
3. The matches of a document with each source are chained in order, with a cost for gaps.
4. Chains are aligned word by word with excerpts of their sources, and long aligned stretches are cut.

A short seed's first occurrence may be a mere fragment of the passage. So every run of `min_words` words is a seed as
well, and goes through the same steps. That finds every exact repeat, wherever its parts were first seen. An edited
passage is aligned only with the places where its seeds were first seen, and can stay if all of those are fragments.

The larger a corpus, the more of its short seeds recur by chance. So matches are examined in as many passes as keep the
working space in proportion to the corpus, and of each pass only the places of its passages stay on disk.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline_outer,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tillworks.llm.arrays import list_bounds, batch_slices, unpack_strings, word_spans
from tillworks.llm.chaining import (
    ROUNDING_TOLERANCE,
    Alignment,
    align_chain,
    collinear_chains,
    merge_runs,
)
from tillworks.llm.columns import (
    ROW_COLUMN,
    document_key,
    doc_id_from_key,
    row_wise_arrow_udf,
    unwrap_rows,
    wrap_rows,
)
from tillworks.llm.evidence import (
    EXCERPT_WORDS,
    EXCERPTS_TYPE,
    Lead,
    cut_out_excerpts,
    excerpts_around,
    find_alignment_candidates,
)
from tillworks.llm.seeds import (
    count_words,
    passes_for,
    find_shared_anchors,
    build_word_blocks,
    word_hashes,
)
from tillworks.operators.lookup import KeyProfile, lookup_join
from tillworks.scratch import (
    Intermediate,
    compute_in_passes,
    materialize,
    materialize_with_cleanup,
)

PASSAGES_TYPE = "array<struct<start: long, end: long, words: long, source_id: long, identity: double>>"
_SPANS_TYPE = (
    "array<struct<first: long, beyond: long, source_id: long, identity: double>>"
)
_SPAN_STRUCT = pa.struct(
    {
        "first": pa.int64(),
        "beyond": pa.int64(),
        "source_id": pa.int64(),
        "identity": pa.float64(),
    }
)
# A pass delivers one excerpt for this many words of the corpus, and so about their size on disk.
_WORDS_PER_DELIVERY = 80
_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class PassageSearch:
    """What counts as a repeated passage, and how it is looked for.

    A passage has `min_words` words or more, at least `min_identity` of them unchanged. It reaches as far as matching
    words outnumber edits, so a lone matching word beyond the last edit is no part of it. Parts from different places
    are joined up if each has `min_part_words` words; shorter phrases recur by chance.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4
    min_part_words: int = 12
    gap_cost: float = 0.1

    def __post_init__(self):
        if self.seed_words < 1 or self.least_seeds < 1:
            raise ValueError(
                "Seeds must be so short that a passage of min_words at min_identity is sure to keep one."
            )

    @property
    def least_seeds(self) -> int:
        """How many seeds any passage shares with its source, as an edit spoils at most `seed_words` of them."""
        spoilt = self.min_words * (1 - self.min_identity) * self.seed_words
        return math.ceil(
            self.min_words - self.seed_words + 1 - spoilt - ROUNDING_TOLERANCE
        )


def cut_repeated_passages(
    documents: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove from `text` the passages that a document with a lesser id also holds, and list them in `passages`.

    A passage has its `start` and `end` in the old text, in code points, its `words`, and the `source_id` and `identity`
    of its longest alignment. Words are separated by ASCII white space and compared with A-Z in lower case.

    Null, empty and short texts stay as they are, as do repeats within one text. A whole copy becomes empty. A null id
    counts as the greatest, texts under one id are ordered by their hash, and repeated rows are one document.
    """
    texts = documents.select(document_key().alias("key"), "text")
    joined = lookup_join(
        wrap_rows(documents, key=document_key()),
        materialize_with_cleanup(_repeats, texts, search).rows,
        "key",
    )
    text = col(ROW_COLUMN)["text"]
    cut_text = row_wise_arrow_udf(
        _cut_passages, f"struct<text: string, passages: {PASSAGES_TYPE}>"
    )
    cut = cut_text(when(isnotnull("stretches"), text.cast("binary")), "stretches")
    result = joined.select(ROW_COLUMN, cut.alias("cut"))
    passages = coalesce("cut.passages", array().cast(PASSAGES_TYPE))
    return unwrap_rows(result, text=coalesce("cut.text", text), passages=passages)


def _repeats(texts: DataFrame, search: PassageSearch) -> DataFrame:
    """The `key` of each text that repeats an earlier one, and the `stretches` of words to cut from it."""
    blocks = Intermediate(build_word_blocks(texts))
    words = count_words(blocks.rows)

    def pairs_of(seed_words: int, *conditions: int) -> DataFrame:
        pairs = find_shared_anchors(blocks.rows, seed_words, *conditions)
        return pairs.withColumns(
            {"seed_words": lit(seed_words), "excerpts": excerpts_around(col("anchors"))}
        )

    full = materialize_with_cleanup(pairs_of, search.min_words)
    short = materialize_with_cleanup(
        pairs_of,
        search.seed_words,
        search.least_seeds,
        2 * search.min_words,
        search.min_part_words,
    )
    blocks.remove()
    needs = short.rows.union(full.rows).select(
        "*", posexplode("excerpts").alias("nth", "excerpt")
    )
    needs = needs.withColumn("anchors", when(col("nth") == 0, col("anchors"))).drop(
        "nth", "excerpts"
    )
    excerpts = _extract_excerpts(texts, needs.select("source", "excerpt"))
    profile = KeyProfile(needs, ["source", "excerpt"])

    def align(some: pa.Array, pieces: pa.ListArray) -> pa.Array:
        return _find_spans_batch(some, pieces, search)

    def aligned(is_due: Column) -> DataFrame:
        source_id = doc_id_from_key(col("source")).alias("source_id")
        piece = struct("source", source_id, "seed_words", "excerpt", "words", "anchors")
        supplied = lookup_join(
            needs.filter(is_due),
            excerpts,
            ["source", "excerpt"],
            "inner",
            profile=profile,
        )
        evidence = (
            supplied.repartition("key")
            .groupBy("key")
            .agg(collect_list(piece).alias("pieces"))
        )
        stretches = _map_text_batches(align, "pieces", _SPANS_TYPE).alias("stretches")
        suspects = texts.filter(is_due).dropDuplicates(["key"]).join(evidence, "key")
        return suspects.select("key", stretches).filter(size("stretches") > 0)

    return compute_in_passes(
        aligned, "key", passes_for(needs.count(), words, _WORDS_PER_DELIVERY)
    )


def _map_text_batches(
    function: Callable[[pa.Array, pa.ListArray], pa.Array],
    excerpts: str,
    result_type: str,
) -> Column:
    """A function of `text` and a list with an element per excerpt, applied to a bounded share of a batch at a time."""

    def over_batch(texts: pa.Array, lists: pa.Array) -> pa.Array:
        spans = batch_slices(
            unpack_strings(texts)[1] + list_bounds(lists) * EXCERPT_WORDS, _BATCH_BYTES
        )
        return pa.concat_arrays([function(texts[span], lists[span]) for span in spans])

    over_batch.__name__ = function.__name__
    # The flag keeps Spark from calling the function once more for a filter on its result.
    return arrow_udf(over_batch, result_type).asNondeterministic()(
        col("text").cast("binary"), excerpts
    )


def _extract_excerpts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The hashes of the `words` of each wanted `source` and `excerpt`, cut out once however many want it."""
    numbers = wanted.groupBy("source").agg(collect_set("excerpt").alias("numbers"))
    sources = (
        texts.withColumnRenamed("key", "source")
        .dropDuplicates(["source"])
        .join(numbers, "source")
    )
    cut = _map_text_batches(cut_out_excerpts, "numbers", EXCERPTS_TYPE)
    return materialize(sources.select("source", inline_outer(cut)))


def _find_spans_batch(
    texts: pa.Array, pieces: pa.ListArray, search: PassageSearch
) -> pa.Array:
    """The long stretches of each text, given the pieces of its sources."""
    words, bounds = word_hashes(texts)
    leads = find_alignment_candidates(
        words,
        bounds,
        pieces,
        min(search.min_part_words, search.min_words),
        search.gap_cost,
    )
    found: list[list[tuple]] = [[] for _ in range(len(texts))]
    for text, own in groupby(leads, key=lambda entry: entry[0]):
        found[text] = _merge_and_filter_spans(
            words[bounds[text] : bounds[text + 1]].data,
            [lead for _, lead in own],
            search,
        )
    return pa.array(found, pa.list_(_SPAN_STRUCT))


def _align_candidates(
    words: Sequence[int], leads: list[Lead], search: PassageSearch
) -> list[tuple[Alignment, int | None]]:
    """The aligned stretches of a text with their sources' ids, by their start. The longest chains are aligned first."""
    chained = [
        (-sum(anchor.length for anchor in chain), lead.source, chain, lead)
        for lead in leads
        for chain in collinear_chains(
            merge_runs(lead.anchors), lead.seed_words, search.gap_cost
        )
    ]
    found, is_aligned = [], bytearray(len(words))
    for _, _, chain, lead in sorted(chained, key=lambda entry: entry[:-1]):
        # A text that repeats itself has many small chains within its best one. They can add nothing.
        if (
            is_aligned.find(
                0, max(chain[0].start - EXCERPT_WORDS, 0), chain[-1].end + EXCERPT_WORDS
            )
            < 0
        ):
            continue
        if len(chain) == 1 and chain[0] in lead.alone:
            parts = [lead.alone[chain[0]]]
        else:
            parts = align_chain(
                chain,
                words,
                lead.words,
                EXCERPT_WORDS,
                search.min_identity,
                search.min_words,
            )
        for part in parts:
            if part.end - part.start >= min(search.min_part_words, search.min_words):
                found.append((part, lead.source_id))
                is_aligned[part.start : part.end] = b"\1" * (part.end - part.start)
    return sorted(found, key=lambda entry: entry[0].start)


def _merge_and_filter_spans(
    words: Sequence[int], leads: list[Lead], search: PassageSearch
) -> list[tuple]:
    """Join alignments that overlap or abut, and give those stretches that are long enough as `_STRETCHES_TYPE`."""
    stretches: list[list[tuple[Alignment, int | None]]] = []
    reached = -1
    for alignment, source_id in _align_candidates(words, leads, search):
        if alignment.start > reached:
            stretches.append([])
        stretches[-1].append((alignment, source_id))
        reached = max(reached, alignment.end)

    found = []
    for stretch in stretches:
        first = stretch[0][0].start
        beyond = max(alignment.end for alignment, _ in stretch)
        if beyond - first >= search.min_words:
            longest, source_id = max(
                stretch, key=lambda entry: entry[0].end - entry[0].start
            )
            found.append(
                (
                    first,
                    beyond,
                    source_id,
                    1 - longest.edits / (longest.end - longest.start),
                )
            )
    return found


def _cut_passages(raw: bytes | None, stretches: list[dict] | None) -> dict | None:
    """Cut stretches of words from a text, each with the space after it."""
    if not stretches:
        return None
    text = raw.decode(errors="replace")
    starts, ends = word_spans(text)
    passages, kept, resume_at = [], [], 0
    for first, beyond, source_id, identity in map(dict.values, stretches):
        passages.append(
            (starts[first], ends[beyond - 1], beyond - first, source_id, identity)
        )
        kept.append(text[resume_at : starts[first]])
        resume_at = starts[beyond] if beyond < len(starts) else len(text)
    return {"text": "".join([*kept, text[resume_at:]]), "passages": passages}
