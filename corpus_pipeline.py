"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. All but the last return documents with the same columns,
and `n_chars` is recomputed whenever a stage changes the text. Each stage is materialized to shared storage, so losing
an executor only recomputes part of one stage. Once a stage is written, its input and temporary files are deleted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillworks.llm import queries
from tillworks.llm.columns import ROW_COLUMN, unwrap_rows, wrap_rows
from tillworks.llm.passages import cut_repeated_passages
from tillworks.llm.secrets import redact_secrets
from tillworks.llm.simhash import drop_near_duplicates
from tillworks.scratch import materialize_with_cleanup
from tillworks.sources.extracts import read_table


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table. Null and empty texts are scored too."""
    scored_df = queries.with_toxicity(
        _wrap_documents(docs), read_table(spark, sf_dir, "labels")
    )
    return scored_df.filter(col("score") < queries.TOXICITY_THRESHOLD).select(
        f"{ROW_COLUMN}.*"
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster. Null, empty and blank texts form one cluster."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document. Drop a document if the removal leaves it blank."""
    deduped_df = cut_repeated_passages(_wrap_documents(docs))
    return _unwrap_with_updated_text(
        deduped_df.filter((size("passages") == 0) | col("text").rlike(r"\S")), docs
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return _unwrap_with_updated_text(redact_secrets(_wrap_documents(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its sequence ID and offset. Null text is treated as empty."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_passages),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        previous_checkpoint = checkpoint
        checkpoint = materialize_with_cleanup(stage, spark, docs, sf_dir)
        if previous_checkpoint:
            previous_checkpoint.remove()
        docs = checkpoint.rows
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside `doc_id` and `text`, so operator output cannot overwrite the original columns."""
    return wrap_rows(docs, doc_id=col("doc_id"), text=col("text"))


def _unwrap_with_updated_text(updated_df: DataFrame, docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return unwrap_rows(updated_df, text=col("text"))
    n_chars = when(col("text") != col(ROW_COLUMN)["text"], length("text")).otherwise(
        col(ROW_COLUMN)["n_chars"]
    )
    return unwrap_rows(updated_df, text=col("text"), n_chars=n_chars)
