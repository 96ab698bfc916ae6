import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import random_text
from tests.support import assert_rows_equal, read_table_rows
from tillworks import scratch
from tillworks.llm import seeds
from tillworks.llm.chaining import (
    Anchor,
    align_chain,
    build_anchors,
    collinear_chains,
    edit_distance,
)
from tillworks.llm.evidence import cut_out_excerpts, find_alignment_candidates
from tillworks.llm.passages import cut_repeated_passages
from tillworks.llm.queries import repeated_passages
from tillworks.session import session_settings


def cut(spark, texts: list[str]) -> list:
    return sorted(
        cut_repeated_passages(corpus.documents(spark, enumerate(texts))).collect()
    )


def test_removes_exact_duplicate_passages_of_at_least_fifty_words(spark):
    lengths = [*range(45, 75), 128, 1000]
    passages = [random_text(length, length) for length in lengths]
    source_text = " ".join(
        f"{random_text(seed, 2000 + seed)} {passage}"
        for seed, passage in enumerate(passages)
    )
    contexts = [
        (random_text(length % 7, 3000 + length), random_text(length % 5, 4000 + length))
        for length in lengths
    ]
    copies = [
        f"{prefix} {passage}\n{suffix}"
        for (prefix, suffix), passage in zip(contexts, passages, strict=True)
    ]
    source_row, *rows = cut(spark, [source_text, *copies])
    assert (source_row.text, source_row.passages) == (source_text, [])
    for row, text, passage, length, (prefix, suffix) in zip(
        rows, copies, passages, lengths, contexts, strict=True
    ):
        start = len(prefix) + 1
        expected = (
            (f"{prefix} {suffix}", [(start, start + len(passage), length, 0, 1.0)])
            if length >= 50
            else (text, [])
        )
        assert (row.text, row.passages) == expected


def test_removes_edited_passage_as_single_span(spark):
    passage = random_text(400, 1)
    reformatted = passage.replace("o", "O").replace(" ", "\t ")
    variants = [
        corpus.apply_word_edits(passage, 25),
        corpus.apply_word_edits(passage, 40, seed=1),
        reformatted,
    ]
    _, *rows = cut(
        spark,
        [
            f"{random_text(30, 2)} {passage}",
            *(f"before{n} {text} after{n}" for n, text in enumerate(variants)),
        ],
    )
    assert [row.text for row in rows] == [f"before{n} after{n}" for n in range(3)]
    edit_counts = [
        [round((1 - match.identity) * match.words) for match in row.passages]
        for row in rows
    ]
    assert edit_counts == [[14], [8], [0]]


def replace_words(passage: str, positions) -> str:
    """Replace the words at the given positions with synthetic words."""
    return " ".join(
        f"{word}0" if i in positions else word for i, word in enumerate(passage.split())
    )


def reference_edit_distance(left: list[str], right: list[str]) -> int:
    row = [*range(len(right) + 1)]
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def densely_edited_pairs() -> list[tuple[str, str]]:
    """Generate (passage, copy) pairs with synthetic edits: evenly spaced, mixed-type and randomly placed."""
    rng, pairs = random.Random(0), []
    for interval in range(5, 21):
        for length in (50, 60, 200):
            passage = random_text(length, len(pairs))
            pairs.append(
                (passage, replace_words(passage, range(2, length - 2, interval)))
            )
    for interval in range(6, 21):
        passage = random_text(120, len(pairs))
        pairs.append(
            (passage, corpus.apply_word_edits(passage, interval, seed=interval))
        )
    for length in [50, 55, 80] * 20:
        passage = random_text(length, len(pairs))
        pairs.append(
            (
                passage,
                replace_words(passage, rng.sample(range(4, length - 4), length // 5)),
            )
        )
    return pairs


def test_removes_densely_edited_passages_and_matches_reference_edit_distance(
    spark, cluster_like
):
    passages, copies = zip(*densely_edited_pairs(), strict=True)
    rows = cut(
        spark,
        [*passages, *(f"before{n} {copy} after{n}" for n, copy in enumerate(copies))],
    )
    assert [row.text for row in rows] == [
        *passages,
        *(f"before{n} after{n}" for n in range(len(copies))),
    ]
    for source_id, (passage, copy, row) in enumerate(
        zip(passages, copies, rows[len(passages) :], strict=True)
    ):
        identity = 1 - reference_edit_distance(passage.split(), copy.split()) / len(
            copy.split()
        )
        assert [(match.source_id, match.identity) for match in row.passages] == [
            (source_id, pytest.approx(identity))
        ]


def test_keeps_texts_below_min_identity_or_composed_of_seen_phrases(spark):
    long_text = random_text(200, 1)
    short_text = random_text(50, 2)
    words = random_text(60, 3).split()
    phrases = [" ".join(words[start : start + 5]) for start in range(0, 60, 5)]
    edited = [
        replace_words(long_text, [*range(6, 200, 8), *range(7, 200, 8)]),
        replace_words(short_text, range(4, 45, 4)),
    ]
    texts = [long_text, short_text, *edited, *phrases, " ".join(words)]
    assert [row.text for row in cut(spark, texts)] == texts


def test_keeps_unique_text_between_reordered_passages(spark):
    first = random_text(300, 1)
    second = random_text(300, 2)
    unique = random_text(30, 3)
    _, inserted, swapped = cut(
        spark,
        [
            f"{first} {second}",
            f"{first} {unique} {second}",
            f"{second} between {first}",
        ],
    )
    assert (inserted.text, len(inserted.passages)) == (f"{unique} ", 2)
    assert (swapped.text, len(swapped.passages)) == ("between ", 2)


def test_removes_duplicate_passage_whose_fragments_appeared_separately(spark):
    words = random_text(80, 1).split()
    fragments = [" ".join(words[start : start + 45]) for start in (0, 15, 35)]
    passage = " ".join(words)
    assert [
        row.text
        for row in cut(spark, [*fragments, f"first {passage}", f"second {passage}"])
    ][-1] == "second "


def test_earlier_fragment_does_not_prevent_duplicate_detection(spark, cluster_like):
    passages = [random_text(50 + seed % 6, seed) for seed in range(90)]
    fragments = [
        " ".join(passage.split()[seed % 2 :][:49])
        for seed, passage in enumerate(passages)
    ]
    originals = [
        f"{random_text(3 * seed, 100 + seed)} {passage}"
        for seed, passage in enumerate(passages)
    ]
    copies = [f"{passage} own{seed}" for seed, passage in enumerate(passages)]
    expected = [*fragments, *originals, *(f"own{seed}" for seed in range(90))]
    assert [
        row.text for row in cut(spark, [*fragments, *originals, *copies])
    ] == expected


def after_own_teaser(words: list[str], seed: int) -> list[list[str]]:
    return [[*words[:49], random_text(150, seed), *words]]


def within_a_long_repeat(words: list[str], seed: int) -> list[list[str]]:
    return [[random_text(80, seed), *words[:49]], [random_text(80, seed), *words]]


def after_all_its_phrases(words: list[str], seed: int) -> list[list[str]]:
    return [*(words[start : start + 8] for start in range(0, len(words), 4)), words]


@pytest.mark.parametrize(
    "hidden", [after_own_teaser, within_a_long_repeat, after_all_its_phrases]
)
def test_removes_exact_duplicate_regardless_of_where_fragments_first_appear(
    spark, hidden
):
    passages = [random_text(50 + seed % 4, seed) for seed in range(40)]
    earlier = [
        " ".join(text)
        for seed, passage in enumerate(passages)
        for text in hidden(passage.split(), 100 + seed)
    ]
    rows = cut(
        spark,
        [*earlier, *(f"{passage} own{seed}" for seed, passage in enumerate(passages))],
    )
    assert [row.text for row in rows[len(earlier) :]] == [
        f"own{seed}" for seed in range(40)
    ]


def test_single_seed_match_detects_full_passage(spark):
    words = random_text(60, 1).split()
    phrases = [" ".join(words[start : start + 4]) for start in range(57) if start != 30]
    *_, row = cut(
        spark,
        [*phrases, " ".join(words), f"{replace_words(' '.join(words), [29, 34])} own"],
    )
    assert row.text == "own"


def test_keeps_only_first_occurrence_of_frequent_passage(spark, cluster_like):
    passage = random_text(60, 0)
    rows = cut(spark, [f"own{i} {passage}" for i in range(3000)])
    assert [row.text for row in rows] == [
        f"own0 {passage}",
        *(f"own{i} " for i in range(1, 3000)),
    ]


def test_multiple_passes_remove_all_duplicates_and_clean_up_intermediates(
    spark, cluster_like, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    for module in ("seeds", "passages"):
        monkeypatch.setattr(f"tillworks.llm.{module}.passes_for", lambda *_: 3)
    originals = [random_text(60, seed) for seed in range(8)]
    phrases = [
        " ".join(text.split()[start : start + 4])
        for text in originals
        for start in range(57)
        if start != 30
    ]
    copies = [
        f"{replace_words(text, [29, 34])} own{i}" for i, text in enumerate(originals)
    ]
    rows = cut(spark, [*phrases, *originals, *copies])
    assert [row.text for row in rows] == [
        *phrases,
        *originals,
        *(f"own{i}" for i in range(8)),
    ]
    assert len([*tmp_path.glob("tillworks/*")]) == 1


def test_pass_count_depends_on_matches_per_word_not_corpus_size():
    assert [
        seeds.passes_for(n_words // 200, n_words, 100) for n_words in (10**8, 10**12)
    ] == [1, 1]
    assert [
        seeds.passes_for(n_words // 22, n_words, 100)
        for n_words in (0, 10**4, 10**8, 10**12)
    ] == [1, 1, 5, 5]


def test_shuffle_batch_count_is_not_quadratic_in_partition_count(spark, monkeypatch):
    batch_counts = []

    def write_and_count_batches(df):
        intermediate = scratch.Intermediate(df)
        batch_counts.append(intermediate.rows.count() if "parcel" in df.columns else 0)
        return intermediate

    monkeypatch.setattr(seeds, "Intermediate", write_and_count_batches)
    documents = corpus.documents(
        spark, enumerate([random_text(400, 0)] * 60)
    ).selectExpr("doc_id as key", "text")
    conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, conf):
        blocks = scratch.materialize(seeds.build_word_blocks(documents))
        pairs = sorted(seeds.find_shared_anchors(blocks, 4).collect())
    assert pairs == [(key, 0, [[0, 0, 400]]) for key in range(1, 60)]
    assert 0 < sum(batch_counts) <= 3 * blocks.count()


def test_multi_hop_shuffle_matches_seeds_to_first_occurrence(spark, monkeypatch):
    monkeypatch.setattr("tillworks.llm.parcels.FAN_OUT", 3)
    monkeypatch.setattr(seeds, "_BLOCK_WORDS", 200)
    documents = corpus.documents(
        spark,
        [
            (key, f"{random_text(key, 100 + key)} {random_text(60, key % 7)}")
            for key in range(40)
        ],
    )
    blocks = scratch.materialize(
        seeds.build_word_blocks(documents.selectExpr("doc_id as key", "text"))
    )
    pairs = sorted(seeds.find_shared_anchors(blocks, 4).collect())
    assert pairs == [(key, key % 7, [[key, key % 7, 60]]) for key in range(7, 40)]


def find_candidates_by_case(cases: list[tuple[str, str, list[Anchor]]]) -> dict:
    """Return alignment candidates keyed by case index. Each case is (text, source of up to 320 words, anchors)."""
    texts, sources, anchors = zip(*cases, strict=True)
    excerpts = cut_out_excerpts(
        pa.array(sources), pa.array([[6, 5, 4, 3, 2, 1, 0]] * len(cases))
    ).to_pylist()
    source = {"source": {"place": 0, "digest": 0}, "source_id": 0, "seed_words": 4}
    evidence = [
        [
            source
            | excerpt
            | {"anchors": [*map(list, chain)] if excerpt["excerpt"] == 1 else None}
            for excerpt in case_excerpts
        ]
        for case_excerpts, chain in zip(excerpts, anchors, strict=True)
    ]
    return dict(
        find_alignment_candidates(
            *seeds.word_hashes(pa.array(texts)), pa.array(evidence), 12, 0.1
        )
    )


def test_spurious_phrase_matches_are_pruned_before_alignment():
    def build_text(gap: int, seed: int) -> str:
        return f"{random_text(10, seed)} {random_text(4, 1)} {random_text(gap, seed + 1)} {random_text(4, 2)}"

    def build_case(gap: int) -> tuple:
        return (
            build_text(gap, 10),
            build_text(gap, 20),
            [Anchor(10, 10, 4), Anchor(14 + gap, 14 + gap, 4)],
        )

    assert [
        *find_candidates_by_case([build_case(200), build_case(2), build_case(100)])
    ] == [1]


def test_batched_anchor_extension_matches_individual_alignment():
    rng, cases = random.Random(0), []

    def sample_words(lengths: tuple[int, ...] = (0, 1, 3, 12, 70)) -> list[str]:
        return [f"w{rng.randrange(vocab_size)}" for _ in range(rng.choice(lengths))]

    for vocab_size in [2, 5, 40] * 2000:
        shared, nearby, prefixes = (
            sample_words((4, 5, 9, 11, 12, 90)),
            sample_words((0, 0, 2, 3, 9)),
            [sample_words(), sample_words()],
        )
        text, source = (
            " ".join(
                [
                    *prefix,
                    *shared,
                    *sample_words((0, 1, 2, 8)),
                    *nearby,
                    *sample_words(),
                ]
            )
            for prefix in prefixes
        )
        offset = rng.randrange(len(shared) - 3)
        cases.append(
            (
                text,
                source,
                [Anchor(len(prefixes[0]) + offset, len(prefixes[1]) + offset, 4)],
            )
        )
    candidates = find_candidates_by_case(cases)
    for i, (text, source, chain) in enumerate(cases):
        expected = [*align_chain(chain, text.split(), source.split(), 64, 0.8, 50)]
        if i not in candidates:
            assert all(alignment.end - alignment.start < 12 for alignment in expected)
        elif candidates[i].alone:
            assert [*candidates[i].alone.values()] == expected
    assert (
        0
        < sum(bool(candidate.alone) for candidate in candidates.values())
        < len(candidates)
        < len(cases)
    )


def test_word_hashes_are_equal_iff_words_match_ignoring_case():
    words = [
        "a" * before + char + "a" * after
        for before in range(20)
        for after in range(20)
        for char in "abB\0é"
    ]
    hashes = seeds.word_hashes(pa.array([" ".join(words), None, "\n".join(words)]))[
        0
    ].tolist()
    lowercased = [word.lower() for word in words] * 2
    assert (
        len({*lowercased})
        == len({*hashes})
        == len({*zip(lowercased, hashes, strict=True)})
    )


def test_handles_edge_case_rows(spark):
    text = random_text(60, 1)
    long_text = random_text(200_000, 2)
    periodic_text = "la " * 3000
    unchanged = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (20, f"{text} {text}"),
        (20, f"{text} {text}"),
        (21, long_text),
        (23, periodic_text),
    ]
    result = cut_repeated_passages(
        corpus.documents(
            spark,
            [*unchanged, (None, text), (22, f"{long_text} end"), (24, periodic_text)],
        )
    )
    assert_rows_equal(
        result.select("doc_id", "text"), [*unchanged, (None, ""), (22, "end"), (24, "")]
    )


def test_removes_all_repeated_ngrams_with_few_false_positives(spark, medium_dir):
    """Every word in a 50-gram seen in an earlier document is removed, and almost no novel text is."""
    result = {row.doc_id: row for row in repeated_passages(spark, medium_dir).collect()}
    seen: set[tuple] = set()
    n_removed = n_novel_removed = 0
    for document in sorted(
        read_table_rows(medium_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        words = document["text"].encode().lower().split()
        ngrams = {
            length: [
                tuple(words[i : i + length]) for i in range(len(words) - length + 1)
            ]
            for length in (4, 50)
        }
        known, repeated = (
            {
                i + offset
                for i, ngram in enumerate(ngrams[n])
                if ngram in seen
                for offset in range(n)
            }
            for n in ngrams
        )
        seen.update(*ngrams.values())
        removed = set()
        for passage in result[document["doc_id"]].passages:
            word_offset = len(corpus.split_words(document["text"][: passage.start]))
            removed |= {*range(word_offset, word_offset + passage.words)}
        assert repeated <= removed
        assert result[document["doc_id"]].text.encode().lower().split() == [
            w for i, w in enumerate(words) if i not in removed
        ]
        n_removed = n_removed + len(removed)
        n_novel_removed = n_novel_removed + len(removed - known)
    assert n_novel_removed < 0.03 * n_removed


@pytest.mark.parametrize("seed", range(30))
def test_best_chain_score_matches_quadratic_dp(seed):
    rng = random.Random(seed)
    anchors = build_anchors(
        [
            (pos, max(0, pos + rng.randint(-40, 40)))
            for pos in sorted(rng.sample(range(400), 40))
        ],
        12,
    )

    def gap_cost(earlier: Anchor, later: Anchor) -> float:
        return 0.1 * (
            later.start - earlier.end + later.source_start - earlier.source_end
        )

    scores: list[float] = []
    for anchor in anchors:
        candidate_scores = (
            score - gap_cost(prev, anchor)
            for prev, score in zip(anchors, scores)
            if prev.source_end - 12 < anchor.source_start
        )
        scores.append(anchor.length + max([0, *candidate_scores]))
    chains = collinear_chains(anchors, 12, 0.1)
    assert sorted(anchor for chain in chains for anchor in chain) == anchors
    best_score = sum(anchor.length for anchor in chains[0]) - sum(
        gap_cost(*pair) for pair in pairwise(chains[0])
    )
    assert best_score == pytest.approx(max(scores))


@settings(deadline=None, max_examples=500, derandomize=True, database=None)
@given(st.text("abc", max_size=9), st.text("abc", max_size=9))
def test_edit_distance_matches_full_dp_table(left, right):
    row = [*range(len(right) + 1)]
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    assert edit_distance(left, right, 5) == (row[-1] if row[-1] <= 5 else None)
