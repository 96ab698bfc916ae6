import random

from tests.llm import corpus
from tests.llm.corpus import random_text
from tests.support import assert_rows_equal, physical_plan, read_table_rows
from tillworks.llm.quality import (
    LineFrequencyThresholds,
    apply_quality_rules,
    add_quality_metrics,
    remove_frequent_lines,
)
from tillworks.llm.queries import quality_verdicts

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_verdicts_match_reference_sql(spark, cluster_like, tmp_path, medium_dir):
    rng = random.Random(1)
    fuzz_texts = [
        "".join(
            rng.choices(["a ", "b ", "C\n", "c\n", "#1\n", "#22\n", " \n", "\r"], k=90)
        )
        for _ in range(200)
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *fuzz_texts,
        random_text(200_000, 1),
        "la " * 50_000,
    ]
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(medium_dir, "documents")
    ]
    rows += [(-i, text, rng.choice([None, "", "site"])) for i, text in enumerate(texts)]
    rows += [(None, fuzz_texts[0]), *[(5, fuzz_texts[1])] * 3]
    data_dir = corpus.write_parquet_tables(
        tmp_path, documents=corpus.documents_table(rows)
    )
    result = quality_verdicts(spark, data_dir)
    corpus.assert_matches_reference_sql(quality_verdicts, result, data_dir)
    assert "Python" not in physical_plan(result)


def test_metrics_match_hand_computed_values(spark):
    half_repeated = f"{'x ' * 25}{random_text(25, 1)}"
    texts = [
        None,
        "a b c d a b c <é>\n \n \nz\nz\nz ",
        "x x x x",
        half_repeated,
        f"x {half_repeated}",
        random_text(49, 1),
    ]
    metrics = sorted(
        add_quality_metrics(corpus.documents(spark, enumerate(texts)))
        .select("doc_id", *METRIC_COLUMNS)
        .collect()
    )
    assert metrics[:3] == [
        (0, 0, 0, 0, 0, 0, True),
        (1, 11, 13, 2, 1, 6, True),
        (2, 4, 4, 0, 0, 4, True),
    ]
    assert [(row.n_repeat_words, row.base_failed) for row in metrics[3:]] == [
        (25, False),
        (26, True),
        (0, True),
    ]


def test_removes_lines_only_above_both_thresholds_per_host(spark):
    def make_page(doc_id: int, footer: str, host: str | None) -> tuple:
        return doc_id, f"{random_text(9, doc_id)}\n\n{footer}", host

    above_thresholds = [make_page(n, f" Page {n * 7}  OF many", None) for n in range(4)]
    at_count_threshold = [make_page(10 + n, "page 1 of many", "few") for n in range(3)]
    duplicate_rows = [make_page(20, "page 1 of many", "resent")] * 9
    at_ratio_threshold = [
        make_page(30 + n, "page 1 of many" if n < 5 else "", "large") for n in range(10)
    ]
    unchanged = [
        *at_count_threshold,
        *duplicate_rows,
        *at_ratio_threshold,
        (50, None, None),
    ]
    cleaned = remove_frequent_lines(
        corpus.documents(spark, above_thresholds + unchanged),
        limits=LineFrequencyThresholds(3, 0.5),
    )
    expected = [(n, f"{random_text(9, n)}\n", 1, 4) for n in range(4)] + [
        (n, text, 0, 0) for n, text, _ in unchanged
    ]
    assert_rows_equal(
        cleaned.select("doc_id", "text", "removed_lines", "removed_words"), expected
    )


def test_removes_line_in_over_1000_documents_regardless_of_host_size(spark, tmp_path):
    texts = ["shop footer"] * 1001 + ["forum footer"] * 1000 + [""] * 100_000
    data_dir = corpus.write_parquet_tables(
        tmp_path, documents=corpus.documents_table(enumerate(texts))
    )
    result = quality_verdicts(spark, data_dir)
    assert_rows_equal(
        result.filter("removed_lines > 0").select("doc_id"),
        [(doc_id,) for doc_id in range(1001)],
    )
    corpus.assert_matches_reference_sql(quality_verdicts, result, data_dir)


def test_rejects_document_with_over_half_its_words_removed(spark):
    banner = random_text(60, 0)
    texts = [
        f"{banner}\n{random_text(n_words, n_words)}"
        for n_words in (0, 59, 60, 61, 200, 300)
    ]
    verdicts = sorted(
        apply_quality_rules(corpus.documents(spark, enumerate(texts)))
        .select("doc_id", "kept")
        .collect()
    )
    assert [row.kept for row in verdicts] == [False, False, True, True, True, True]
