"""Exact similarity join for texts within edit distance 2, avoiding all-pairs comparison in large blocks.

Signatures are generated so that any two matching texts share at least one. Only texts with a common signature
are compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    substring,
    xxhash64,
)

from tillworks.operators.pairs import (
    LARGE_GROUP_SIZE,
    generate_pairs_within_groups,
    with_large_group_size,
)
from tillworks.scratch import materialize
from tillworks.session import get_shuffle_partitions

MAX_EDITS = 2
# The number of deletion signatures is quadratic in text length, so longer texts use segment signatures instead.
SHORT_TEXT_LENGTH = 40


def find_similar_text_pairs(
    texts: DataFrame, block_keys: Sequence[str], large_block_threshold: int = 100
) -> DataFrame:
    """Return `block_keys`, `text_a` < `text_b` and `distance` for all pairs in a block at most two edits apart.

    `texts` must have distinct rows of `block_keys` and `text`. Edits are insertions, deletions and substitutions
    of single code points. For blocks of up to `large_block_threshold` texts, comparing all pairs is cheaper than
    generating signatures, so the whole block shares one signature.
    """
    with_block_size = materialize(
        with_large_group_size(texts, block_keys, large_block_threshold)
    )
    large_blocks = with_block_size.dropna(subset=[LARGE_GROUP_SIZE]).repartition(
        get_shuffle_partitions(texts.sparkSession), *block_keys, "text"
    )
    length = F.length("text")
    signatures = (
        with_block_size.filter(col(LARGE_GROUP_SIZE).isNull())
        .select(*block_keys, "text", xxhash64(*block_keys).alias("signature"))
        .union(
            _build_deletion_signatures(
                large_blocks.filter(length <= SHORT_TEXT_LENGTH + MAX_EDITS), block_keys
            )
        )
        .union(
            _build_segment_signatures(
                large_blocks.filter(length > SHORT_TEXT_LENGTH), block_keys
            )
        )
    )
    # Nearly all signatures are unique. Count the hashes alone first to exclude those rows from pair generation.
    shared_signatures = materialize(
        signatures.groupBy("signature")
        .count()
        .filter(col("count") > 1)
        .select("signature")
    )
    candidates = materialize(
        signatures.join(shared_signatures, "signature", "left_semi").distinct()
    )
    return (
        generate_pairs_within_groups(candidates, [*block_keys, "signature"], "text")
        .select(
            *block_keys, col("a.text").alias("text_a"), col("b.text").alias("text_b")
        )
        .withColumn("distance", levenshtein("text_a", "text_b", MAX_EDITS))
        .filter(col("distance") >= 0)
        .distinct()
    )


def _build_deletion_signatures(
    texts: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Hash every variant of a text with up to two characters deleted. Matching texts always share a variant.

    Deleting just past the end is a no-op. Only one position is tried in each run of identical characters.
    """

    def delete_char(column_name: str, position: Column) -> Column:
        return overlay(column_name, lit(""), position, 1)

    def equals_next_char(column_name: str, position: Column) -> Column:
        current_char = substring(column_name, position, 1)
        next_char = substring(column_name, position + 1, 1)
        return position.between(1, F.length(column_name)) & (current_char == next_char)

    first_pos = col("first")
    second_pos = col("second")
    return (
        texts.withColumn("first", explode(sequence(lit(1), F.length("text") + 1)))
        .filter(~equals_next_char("text", first_pos - 1))
        .withColumn("shortened", delete_char("text", first_pos))
        .withColumn("second", explode(sequence(first_pos, F.length("shortened") + 1)))
        .filter(~equals_next_char("shortened", second_pos))
        .select(
            *block_keys,
            "text",
            xxhash64(*block_keys, delete_char("shortened", second_pos)).alias(
                "signature"
            )
        )
    )


def _build_segment_signatures(texts: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Hash each substring that could be one of the three segments of a matching text of equal or shorter length.

    Two edits leave at least one of that text's segments intact and shift it by at most two positions.
    """
    layouts = [
        [length_diff, segment, shift]
        for length_diff in range(MAX_EDITS + 1)
        for segment, shifts in enumerate(
            ([0], range(-MAX_EDITS, MAX_EDITS + 1), [length_diff])
        )
        for shift in shifts
    ]
    length_diff, segment, shift = (col("layout")[i] for i in range(3))
    length = F.length("text") - length_diff
    start = floor(length * segment / 3)
    stop = floor(length * (segment + 1) / 3)
    signature = xxhash64(
        *block_keys, length, segment, substr("text", start + shift + 1, stop - start)
    )
    return texts.withColumn("layout", explode(lit(layouts))).select(
        *block_keys, "text", signature.alias("signature")
    )
