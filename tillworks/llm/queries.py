"""Queries that run the corpus operators on a directory of tables with production parameters.

For large outputs, such as token ids, a query returns a digest that is easy to compare.
"""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillworks.llm.arrays import apply_in_blocks
from tillworks.llm.bpe import DECODE_BATCH_SIZE, Vocabulary, token_ids
from tillworks.llm.neighbours import nearest_neighbours
from tillworks.llm.packing import ID_TYPE, split_into_pieces, pack_sequences, tokenize
from tillworks.llm.passages import cut_repeated_passages
from tillworks.llm.quality import apply_quality_rules
from tillworks.llm.secrets import GENERIC_RULES, find_secrets
from tillworks.llm.simhash import near_duplicate_groups
from tillworks.llm.toxicity import score_toxicity, train_classifier
from tillworks.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from tillworks.sources.extracts import read_table

# Each batch of texts is held in several copies outside the executor heap. Spark's default is four times this size.
ARROW_BATCH_SETTING = ("spark.sql.execution.arrow.maxBytesPerBatch", "16m")
TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    vocabulary = Vocabulary.from_rank_file(
        _get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )

    def compute_digests(id_lists: pa.Array) -> pa.Array:
        id_digests = [
            hashlib.sha256(ids.values.to_numpy().astype(ID_TYPE)).hexdigest()
            for ids in id_lists
        ]
        text_digests = [
            hashlib.sha256(text.as_buffer()).hexdigest()
            for text in vocabulary.spell(id_lists)
        ]
        columns = [
            id_lists.value_lengths().cast(pa.int64()),
            pa.array(id_digests, pa.string()),
            pa.array(text_digests, pa.string()),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def decode_and_digest(id_lists: pa.Array) -> pa.Array:
        return apply_in_blocks(compute_digests, id_lists, DECODE_BATCH_SIZE)

    # Chained UDFs run in one Python worker, so the token ids, which are larger than the text, never reach the JVM.
    round_trip = decode_and_digest.asNondeterministic()(
        token_ids(col("text"), vocabulary)
    )
    return (
        _read_texts(spark, data_dir)
        .select("doc_id", round_trip.alias("digests"))
        .select("doc_id", "digests.*")
    )


def similar_embeddings(
    spark: SparkSession, data_dir: str, *, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Return the `k` nearest neighbours of each embedding whose id is a multiple of `query_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % query_every == 0), k
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, returning the remaining text and the removed passages."""
    return cut_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        size("passages").cast("long").alias("n_passages"),
        aggregate(
            "passages.words", lit(0).cast("long"), lambda total, words: total + words
        ).alias("removed_words"),
        "passages",
        "text",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, along with the matching rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    scored = with_toxicity(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per generic rule, a digest of those spans, and the spans of all rules.

    A generic rule's span covers its full match, so an assignment's span starts at the variable name.
    """
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def build_span(secret: Column) -> Column:
        start = when(
            secret["kind"].isin(generic_kinds), secret["match_start"]
        ).otherwise(secret["start"])
        formatted = concat_ws(":", secret["kind"], start, secret["end"])
        return struct(
            start.alias("start"), secret["rule"].alias("rule"), formatted.alias("spelt")
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, build_span))["spelt"], ",")

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    # Leave the Arrow batch size unchanged: a repeated fragment is tokenized once per batch, so large batches save work.
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the lines removed as per-source boilerplate, and whether it is kept."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return apply_quality_rules(documents).select(
        "doc_id", *metric_columns, "kept", "removed_lines", "removed_words"
    )


def with_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a toxicity `score` column using a model trained on the labels that are not held out."""
    _set_default_arrow_batch_size(documents.sparkSession)
    return score_toxicity(
        documents, train_classifier(documents, labels.filter(~_is_held_out()))
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, split and pack documents, replacing each piece's token ids with a checksum."""
    tokenized = tokenize(
        documents,
        _get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=END_OF_DOCUMENT,
    )
    pieces = split_into_pieces(tokenized, SEQUENCE_TOKENS)
    return pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size unless already configured. It is not restored, since evaluation is lazy."""
    config_key, default_size = ARROW_BATCH_SETTING
    spark.conf.set(config_key, spark.conf.get(config_key, default_size))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    _set_default_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Return a predicate that selects a deterministic quarter of the ids for evaluating the classifier."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename)
