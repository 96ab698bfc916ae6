"""End-to-end pipeline tests and checks shared by all document operators. Insults and keys are synthetic test data."""

from functools import partial

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import random_text
from tests.support import assert_rows_equal
from tillworks import scratch
from tillworks.llm import bpe
from tillworks.llm.packing import tokenize
from tillworks.llm.passages import cut_repeated_passages
from tillworks.llm.quality import apply_quality_rules
from tillworks.llm.queries import build_packing_manifest
from tillworks.llm.secrets import redact_secrets
from tillworks.llm.simhash import drop_near_duplicates
from tillworks.scratch import materialize

CLEAN_DOCS = {doc_id: random_text(80, doc_id) for doc_id in range(200)} | {
    200: random_text(5000, 200),
    201: None,
}
TOXIC_DOCS = {
    doc_id: f"{random_text(80, doc_id)} blockhead nincompoop blockhead"
    for doc_id in range(300, 360)
}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[0],
    401: f"{CLEAN_DOCS[200]} more",
    402: "",
    403: " ".join(CLEAN_DOCS[200].split()[100:300]),
}
DOCS_TO_EDIT = {
    500: f"{random_text(60, 500)}\n{CLEAN_DOCS[1]}",
    501: f"{random_text(60, 501)} password: madeUpForTheTest1",
}
EXPECTED_DOCS = CLEAN_DOCS | {
    500: f"{random_text(60, 500)}\n",
    501: f"{random_text(60, 501)} password: [REDACTED]",
}
OPERATORS = {
    "encode": partial(
        bpe.encode,
        vocabulary=bpe.Vocabulary.from_ranks(
            {bytes([byte]): byte for byte in range(256)}
        ),
    ),
    "tokenize": lambda documents: tokenize(
        documents, corpus.get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    ),
    "near_duplicates": drop_near_duplicates,
    "passages": cut_repeated_passages,
    "secrets": redact_secrets,
    "quality": apply_quality_rules,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    labelled_ids = [*range(150), *range(300, 345)]
    return corpus.write_parquet_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=corpus.documents_table(
            [
                *(CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | DOCS_TO_EDIT).items(),
                (7, CLEAN_DOCS[7]),
                (None, CLEAN_DOCS[8]),
            ]
        ),
        labels=pa.table(
            {
                "doc_id": labelled_ids,
                "toxic": [int(doc_id in TOXIC_DOCS) for doc_id in labelled_ids],
            }
        ),
    )


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    extra_row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        extra_row_counts.append(docs.count() - len(EXPECTED_DOCS))
    assert extra_row_counts == [6, 1, 0, 0]
    assert_rows_equal(docs, corpus.documents_table(EXPECTED_DOCS.items()))


def test_run_packs_retained_documents(spark, data_dir):
    expected = build_packing_manifest(corpus.documents(spark, EXPECTED_DOCS.items()))
    assert_rows_equal(
        *(
            df.drop("sequence_id", "offset")
            for df in (corpus_pipeline.run(spark, data_dir), expected)
        )
    )


def test_run_cleans_up_scratch_files_of_completed_stages(
    spark, data_dir, tmp_path, monkeypatch
):
    def copy_stage(spark, docs, input_dir):
        scratch_dir_counts.append(len([*tmp_path.glob("tillworks/*")]))
        return materialize(docs)

    scratch_dir_counts: list[int] = []
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", copy_stage)] * 4)
    assert_rows_equal(
        corpus_pipeline.run(spark, data_dir),
        spark.read.parquet(f"{data_dir}/documents.parquet"),
    )
    assert scratch_dir_counts == [0, 1, 1, 1]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, data_dir, name, stage
):
    edge_case_docs = corpus.documents(
        spark, [*enumerate(corpus.EDGE_CASE_TEXTS), (None, None, None), (4, "one")]
    )
    docs = corpus.with_conflicting_columns(edge_case_docs).selectExpr(
        "*", "'s' AS score", "'p' AS passages", "'s' AS secrets", "1 AS ids"
    )
    result = stage(spark, docs, data_dir)
    if name == "best_fit_packing":
        assert_rows_equal(result.select("doc_id"), docs.select("doc_id"))
    elif name == "simhash_near_dedup":
        assert_rows_equal(result, docs.filter("doc_id NOT IN (1, 2, 3)").distinct())
    else:
        assert_rows_equal(result, docs)
    assert stage(spark, docs.limit(0), data_dir).isEmpty()


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_other_columns_and_handles_empty_input(
    spark, cluster_like, name
):
    documents = corpus.with_conflicting_columns(
        corpus.documents(spark, [(1, CLEAN_DOCS[1]), *DOCS_TO_EDIT.items()])
    )
    corpus.assert_conflicting_columns_preserved(OPERATORS[name](documents))
    assert OPERATORS[name](documents.limit(0)).isEmpty()
