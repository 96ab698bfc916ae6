"""Allow or block URLs without a shuffle, using a broadcast trie of reversed host labels and path segments."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract,
    translate,
)

from tillworks.llm.columns import unwrap_rows, wrap_rows
from tillworks.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Field order defines rule precedence: the longest rule wins, and ties go to "block", which sorts after "allow".
MATCH_TYPE = "struct<length: int, verdict: string, rule: string>"
_ARROW_MATCH = pa.struct(
    {"length": pa.int32(), "verdict": pa.string(), "rule": pa.string()}
)
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Sentinel keys for a host's path trie and the rules ending at a node. They cannot collide with a label or segment.
_PATHS, _RULES = 0, 1


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )


def build_trie(rules: Iterable[UrlRule]) -> dict:
    """Build a trie of nested dicts, keyed by reversed host labels and then by path segments."""
    root: dict = {}
    for rule in rules:
        host = rule.host.translate(_LOWER_CASE)
        *segments, segment_prefix = rule.path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _RULES,
            len(segment_prefix),
        ):
            node = node.setdefault(key, {})
        match = (len(host + rule.path), rule.verdict, host + rule.path)
        node[segment_prefix] = max(match, node.get(segment_prefix, match))
    return root


def iter_matching_rules(
    trie: dict, host: str, path: str
) -> Iterator[tuple[int, str, str]]:
    """Yield the length, verdict and text of each matching rule. Lookup time is independent of the number of rules."""
    host_node, segments = trie, path.split("/")
    for label in reversed(host.split(".")):
        if not (host_node := host_node.get(label)):
            return
        node = host_node.get(_PATHS)
        for segment in segments:
            if not node:
                break
            # A rule's path may end in the middle of a segment.
            for length, rules in node.get(_RULES, {}).items():
                if segment[:length] in rules:
                    yield rules[segment[:length]]
            node = node.get(segment)


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    *,
    default: str = ALLOW,
    max_trie_chars: int = 4 * 2**20,
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` and its `verdict` for each `url`, using `default` if no rule matches.

    The longest rule (host plus path) takes precedence, and block rules win ties. The host is everything
    between `://` and the path, with A-Z lowercased. A null URL or one without `://` has an empty host and path.
    Rows are classified independently, and the four columns overwrite existing columns of the same name.

    Each trie holds at most `max_trie_chars` of rules. Longer lists are applied in several passes with the same result.
    """
    url = make_valid_utf8(coalesce("url", lit("")))
    host = translate(
        regexp_extract(url, HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    classified = wrap_rows(
        pages,
        host=host,
        path=regexp_extract(url, HOST_AND_PATH, 2),
        match=lit(None).cast(MATCH_TYPE),
    )
    for batch_index, batch in enumerate(_batch_rules(rules, max_trie_chars)):
        classified = materialize(classified) if batch_index else classified
        trie = pages.sparkSession.sparkContext.broadcast(build_trie(batch))
        classified = classified.withColumn(
            "match", greatest("match", _longest_match(trie))
        )
    verdict = coalesce("match.verdict", lit(default))
    return unwrap_rows(
        classified,
        host=col("host"),
        path=col("path"),
        rule=col("match.rule"),
        verdict=verdict,
    )


def _longest_match(trie: Broadcast) -> Column:
    @arrow_udf(MATCH_TYPE)
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        return pa.array(
            [max(iter_matching_rules(trie.value, *url), default=None) for url in urls],
            _ARROW_MATCH,
        )

    return longest_match("host", "path")


def _batch_rules(rules: Iterable[UrlRule], max_chars: int) -> Iterator[list[UrlRule]]:
    batch, batch_chars = [], 0
    for rule in rules:
        size = len(rule.host + rule.path)
        if batch and batch_chars + size > max_chars:
            yield batch
            batch, batch_chars = [], 0
        batch.append(rule)
        batch_chars += size
    yield batch
