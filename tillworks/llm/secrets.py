"""Find and redact credentials using only built-in Spark functions.

A trigram index selects the candidate documents for each rule, and the rule's regex runs only on those. A rule with
no required trigrams, such as a run of hexadecimal digits, scans every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    greatest,
    isnull,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillworks.functions.binding import let
from tillworks.llm.columns import ROW_COLUMN, prefix_scan, unwrap_rows, wrap_rows
from tillworks.llm.trigrams import (
    find_candidate_documents,
    build_inverted_index,
    build_trigram_query,
    trigrams_in,
)
from tillworks.operators.lookup import lookup_join
from tillworks.scratch import materialize

SECRETS_TYPE = (
    "array<struct<start: int, rule: int, end: int, kind: string, match_start: int>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. `pattern` must use regex syntax common to Java and Python and never match empty text.

    The secret is capture group `group`, which must extend to the end of the match; put trailing context in a lookahead.
    Matches are leftmost and non-overlapping. A match whose secret is shorter than `min_length` is dropped, not retried.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Documented formats of widely used tokens and key files.
KNOWN_FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/=\r\n]+)",
        group=1,
    ),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", group=1),
)
DEFAULT_RULES = GENERIC_RULES + KNOWN_FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a `secrets` array of structs, sorted by their `start`, `rule` index, `end` and `kind` fields.

    Offsets are in code points and `end` is exclusive. `match_start` is the start of the full regex match, such as the
    variable name in an assignment. Secrets from different rules may overlap. Null or empty text yields an empty array.
    Rows that share an id become candidates together but are verified individually, and rows with a null id are scanned
    with every rule. `index` may be a stored result of `build_inverted_index` for these documents; otherwise only the
    trigrams that the rules require are indexed.
    """
    queries = {
        str(rule_index): query
        for rule_index, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern))
    }
    wrapped = wrap_rows(documents, doc_id=col("doc_id"))
    if queries:
        if index is None:
            index = build_inverted_index(
                documents, set().union(*map(trigrams_in, queries.values()))
            )
        wrapped = lookup_join(
            wrapped, materialize(find_candidate_documents(index, queries)), "doc_id"
        )

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        text = col(ROW_COLUMN)["text"]
        is_candidate = (
            isnull("doc_id") | array_contains("satisfied", str(rule_index))
            if str(rule_index) in queries
            else lit(True)
        )
        matches = when(
            is_candidate,
            when(text.rlike(rule.pattern), _find_match_spans(text, rule_index, rule)),
        )
        return coalesce(matches, array().cast(SECRETS_TYPE))

    secrets = concat(
        array().cast(SECRETS_TYPE),
        *(apply_rule(rule_index, rule) for rule_index, rule in enumerate(rules)),
    )
    return unwrap_rows(
        wrapped.select(ROW_COLUMN, sort_array(secrets).alias("secrets")),
        secrets=col("secrets"),
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Apply `find_secrets` and replace each run of overlapping or adjacent secrets in `text` with a single mask.

    Null texts and texts without secrets are left unchanged.
    """
    with_secrets = find_secrets(documents, rules)
    starts = col("secrets")["start"]
    ends = col("secrets")["end"]

    def apply_mask(characters: Column) -> Column:
        gap_starts = array_prepend(prefix_scan(ends, greatest), 0)
        gaps = zip_with(
            gap_starts,
            array_append(starts, size(characters)),
            lambda start, end: array(start, end - start),
        )
        retained_gaps = F.filter(
            gaps, lambda gap, i: (gap[1] > 0) | (i == 0) | (i == size("secrets"))
        )
        return array_join(
            transform(
                retained_gaps,
                lambda gap: array_join(F.slice(characters, gap[0] + 1, gap[1]), ""),
            ),
            mask,
        )

    # Seeking into a character array takes constant time, whereas each substring call scans from the start of the text.
    redacted = when(size("secrets") > 0, let(split("text", ""), apply_mask))
    return with_secrets.withColumn("text", coalesce(redacted, "text"))


def _find_match_spans(text: Column, rule_index: int, rule: SecretRule) -> Column:
    """Return the rule's match spans. Spark gives no match offsets, so they are derived from match and gap lengths."""

    def get_lengths(texts: Column) -> Column:
        return transform(texts, lambda part: F.length(part))

    def get_group_lengths(group: int) -> Column:
        return get_lengths(regexp_extract_all(text, lit(rule.pattern), group))

    def build_span(match: Column, length: Column) -> Column:
        end = match["end"]
        fields = {
            "start": end - length,
            "rule": lit(rule_index),
            "end": end,
            "kind": lit(rule.kind),
        }
        fields["match_start"] = end - match["length"]
        return when(
            length >= rule.min_length,
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    def locate_matches(match_lengths: Column) -> Column:
        offset_deltas = zip_with(
            get_lengths(split(text, rule.pattern)),
            match_lengths,
            lambda gap, match: gap + match,
        )
        ends = prefix_scan(offset_deltas, add)
        return zip_with(
            ends,
            match_lengths,
            lambda end, length: struct(end.alias("end"), length.alias("length")),
        )

    return array_compact(
        zip_with(
            let(get_group_lengths(0), locate_matches),
            get_group_lengths(rule.group),
            build_span,
        )
    )
