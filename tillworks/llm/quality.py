"""Per-document quality metrics and per-host boilerplate removal, using only built-in Spark functions.

Boilerplate such as menus, banners and footers appears as lines shared by many documents from the same host. These
lines are counted by hash and removed, and documents that were mostly boilerplate are rejected. Only hashes and counts
are shuffled, unless the caller reads the text downstream.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    isnull,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tillworks.functions.binding import let
from tillworks.llm.columns import (
    ROW_COLUMN,
    document_key,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from tillworks.operators.lookup import lookup_join
from tillworks.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class LineFrequencyThresholds:
    """Document frequency thresholds for boilerplate removal.

    A line is removed if it occurs in more than `max_documents` of a host's documents and in more than `max_share` of
    them. A line in more than `always_above` documents is removed regardless of host size, because large hosts have many
    templates. A document is flagged as `depleted` if less than `min_share_left` of its words remain.
    """

    max_documents: int = 5
    max_share: float = 0.01
    min_share_left: float = 0.5
    always_above: int = 1000


def add_quality_metrics(
    documents: DataFrame, *, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add quality metrics for each document's full text. Null text counts as empty, so it has zero counts and fails.

    - `n_words`, `word_chars`: number of words (split on ASCII whitespace) and their total length in code points.
    - `n_symbols`: number of characters typical of markup.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a trigram that occurs more than once in the text.
    - `base_failed`: true if there are fewer than `min_words` words, or more than `max_repeat_percent` of them repeat.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    split_df = wrap_rows(documents, text=text_or_empty()).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(split(text, "\n"), _has_word),
        }
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    metrics_df = split_df.select(
        ROW_COLUMN,
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )
    failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    return unwrap_rows(
        metrics_df, **{name: col(name) for name in metrics}, base_failed=failed
    )


def remove_frequent_lines(
    documents: DataFrame,
    host: str = "source",
    limits: LineFrequencyThresholds = LineFrequencyThresholds(),
) -> DataFrame:
    """Remove each host's frequent lines from `text`, and add `removed_lines`, `removed_words` and `depleted`.

    Lines are compared after lowercasing, replacing numbers with 0 and collapsing whitespace. Blank lines are kept.
    Null hosts are grouped together, and duplicate rows count as one document. Null or empty text is left unchanged and
    is not flagged as `depleted`.
    """
    key = struct(
        xxhash64(isnull(host), host).alias("host"), document_key().alias("document")
    )
    split_df = documents.select(
        key.alias("key"),
        posexplode(split(text_or_empty(), "\n")).alias("number", "line"),
    )
    normalised_df = split_df.select(
        "key", "number", _normalise_line(col("line")).alias("line")
    )
    num_words = when(col("line") != "", size(split("line", " "))).otherwise(0)
    lines_df = materialize(
        normalised_df.select(
            "key", "number", xxhash64("line").alias("line"), num_words.alias("words")
        )
    )

    non_blank_df = lines_df.filter(col("words") > 0).withColumn("host", col("key.host"))
    flagged_df = lookup_join(
        non_blank_df,
        _find_frequent_lines(lines_df, limits).withColumn("frequent", lit(True)),
        ["host", "line"],
    )
    doc_lines = collect_set(struct("number", "words", "frequent"))
    removed = F.filter("lines", lambda line: line["frequent"])
    removals_df = (
        flagged_df.groupBy("key")
        .agg(doc_lines.alias("lines"))
        .filter(size(removed) > 0)
    )
    removals_df = removals_df.select(
        "key",
        removed["number"].alias("numbers"),
        _sum_word_counts(removed).alias("lost"),
        _sum_word_counts(col("lines")).alias("had"),
    )

    joined_df = wrap_rows(documents, key=key).join(
        materialize(removals_df), "key", "left"
    )
    text = col(ROW_COLUMN)["text"]
    return unwrap_rows(
        joined_df,
        text=when(isnull("numbers"), text).otherwise(_drop_lines(text, col("numbers"))),
        removed_lines=coalesce(array_size("numbers"), lit(0)).cast("long"),
        removed_words=coalesce("lost", lit(0)),
        depleted=(
            col("had") - col("lost") < limits.min_share_left * col("had")
        ).eqNullSafe(True),
    )


def apply_quality_rules(
    documents: DataFrame,
    host: str = "source",
    limits: LineFrequencyThresholds = LineFrequencyThresholds(),
) -> DataFrame:
    """Run `add_quality_metrics` on the original text, then `remove_frequent_lines`; set `kept` if both checks pass."""
    cleaned_df = remove_frequent_lines(add_quality_metrics(documents), host, limits)
    return cleaned_df.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def _find_frequent_lines(
    lines_df: DataFrame, limits: LineFrequencyThresholds
) -> DataFrame:
    """Return the (`host`, `line`) pairs whose document frequency exceeds the thresholds.

    Distinct counts include the document in the shuffle key, which avoids hot keys.
    """
    doc_freq_df = (
        lines_df.filter(col("words") > 0)
        .groupBy("key.host", "line")
        .agg(count_distinct("key.document").alias("holders"))
    )
    candidates_df = materialize(
        doc_freq_df.filter(
            col("holders") > min(limits.max_documents, limits.always_above)
        )
    )
    host_sizes_df = (
        lines_df.filter(col("number") == 0)
        .groupBy("key.host")
        .agg(count_distinct("key.document").alias("documents"))
    )
    joined_df = lookup_join(candidates_df, host_sizes_df, "host", "inner")
    threshold = least(limits.max_share * col("documents"), lit(limits.always_above))
    return materialize(
        joined_df.filter(col("holders") > threshold).select("host", "line")
    )


def _normalise_line(line: Column) -> Column:
    return trim(
        regexp_replace(
            regexp_replace(lower(line), "[0-9]+", "0"), WHITESPACE_PATTERN, " "
        )
    )


def _has_word(line: Column) -> Column:
    return line.rlike(WORD_PATTERN)


def _sum_word_counts(lines: Column) -> Column:
    return aggregate(
        lines, lit(0).cast("long"), lambda total, line: total + line["words"]
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return array_join(let(split(text, "\n"), filter_lines), "\n")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of `WINDOW_WORDS` words that occurs more than once.

    Integers sort much faster than strings, so n-grams are first sorted as hashes with their position in the low bits.
    The few that share a hash are then sorted and compared as text, so hash collisions cannot affect the count.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(WINDOW_WORDS)]

    def find_duplicates(arr: Column, key_fn) -> Column:
        def is_duplicate(x: Column, i: Column) -> Column:
            return (key_fn(x) == key_fn(get(arr, i - 1))) | (
                key_fn(x) == key_fn(get(arr, i + 1))
            )

        return F.filter(arr, is_duplicate)

    def resolve_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(concat_ws(" ", *get_ngram(pos)).alias("text"), pos.alias("place"))

    positions = sequence(lit(0), size(words) - WINDOW_WORDS)
    sorted_hashes = sort_array(
        transform(positions, lambda pos: shiftleft(xxhash64(*get_ngram(pos)), 32) + pos)
    )
    candidates = let(
        sorted_hashes,
        lambda arr: find_duplicates(arr, lambda packed: shiftright(packed, 32)),
    )
    repeated = let(
        sort_array(transform(candidates, resolve_ngram)),
        lambda arr: find_duplicates(arr, lambda x: x["text"]),
    )
    covered = flatten(
        transform(repeated["place"], lambda pos: sequence(pos, pos + WINDOW_WORDS - 1))
    )
    return when(size(words) > WINDOW_WORDS, size(array_distinct(covered))).otherwise(0)
