"""A trigram inverted index for finding the documents that a regular expression can match.

Based on Russ Cox's "Regular Expression Matching with a Trigram Index". A pattern is compiled to a Boolean
query, such as `(tok AND oke AND ken) OR (sec AND ecr ...)`, that every matching text satisfies. Trigrams are
lowercase ASCII, so one index serves both case-sensitive and case-insensitive patterns.
"""

import re
import warnings
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import groupby
from operator import and_, itemgetter, or_
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    lower,
    regexp_extract_all,
    size,
    when,
)

# A subpattern that expands to more literals than this is treated as unknown text.
MAX_LITERAL_VARIANTS = 8


class AllOf(NamedTuple):
    parts: tuple["Query", ...]


class AnyOf(NamedTuple):
    options: tuple["Query", ...]


# None represents the match-all query.
Query = str | AllOf | AnyOf | None


def build_trigram_query(pattern: str) -> Query:
    """Build the query that any matching text satisfies. Return None if no trigram is required or syntax is Java-only."""
    try:
        with warnings.catch_warnings(action="error"):
            return _build_sequence_query(syntax.parse(pattern))
    except (re.error, FutureWarning):
        return None


def trigrams_in(query: Query) -> set[str]:
    if isinstance(query, str):
        return {query}
    return set().union(*map(trigrams_in, query[0])) if query else set()


def build_inverted_index(
    documents: DataFrame, trigrams: Iterable[str] | None = None
) -> DataFrame:
    """Return a (`trigram`, `doc_id`) row per distinct trigram in each text, optionally limited to `trigrams`."""
    pattern = (
        r"\p{ASCII}{3}" if trigrams is None else _build_trie_regex(sorted(trigrams))
    )
    matches = regexp_extract_all(lower("text"), lit(f"(?=({pattern}))"), 1)
    return documents.select(explode(array_distinct(matches)).alias("trigram"), "doc_id")


def find_candidate_documents(
    index: DataFrame, queries: Mapping[str, Query]
) -> DataFrame:
    """Return each `doc_id` whose postings satisfy any query, with the matching query names in `satisfied`."""
    query_trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
    doc_trigrams = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("doc_id")
        .agg(collect_set("trigram").alias("held"))
    )

    def build_predicate(query: Query) -> Column:
        if isinstance(query, str):
            return array_contains("held", query)
        return reduce(
            and_ if isinstance(query, AllOf) else or_, map(build_predicate, query[0])
        )

    satisfied = array_compact(
        array(*(when(build_predicate(query), name) for name, query in queries.items()))
    )
    return doc_trigrams.select("doc_id", satisfied.alias("satisfied")).filter(
        size("satisfied") > 0
    )


def _build_trie_regex(words: list[str]) -> str:
    """Build a regex that tests each shared prefix only once. `words` must be sorted and of equal length."""
    if not words[0]:
        return ""
    branches = (
        rf"\x{ord(head):02x}" + _build_trie_regex([word[1:] for word in group])
        for head, group in groupby(words, itemgetter(0))
    )
    return f"(?:{'|'.join(branches)})"


def _build_sequence_query(nodes: Iterable[tuple]) -> Query:
    """Build a sequence's query, expanding adjacent nodes with few variants together because trigrams may span them."""
    required, literals = [], {""}
    for node in nodes:
        variants = _expand_sequence([node])
        if variants and len(literals) * len(variants) <= MAX_LITERAL_VARIANTS:
            literals = {prefix + suffix for prefix in literals for suffix in variants}
        else:
            required += [
                _build_literals_query(literals),
                None if variants else _build_node_query(*node),
            ]
            literals = variants or {""}
    return _all_of([*required, _build_literals_query(literals)])


def _build_node_query(opcode, argument) -> Query:
    match opcode:
        case syntax.SUBPATTERN:
            return _build_sequence_query(argument[-1])
        case syntax.BRANCH:
            return _any_of(map(_build_sequence_query, argument[1]))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _build_sequence_query(list(argument[2]) * min(argument[0], 3))
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    """Return every literal a sequence can match, lowercased, or None if they are too many, unknown or non-ASCII."""
    literals = {""}
    for node in nodes:
        suffixes = _expand_node(*node)
        if (
            not suffixes
            or len(literals) * len(suffixes) > MAX_LITERAL_VARIANTS
            or not all(map(str.isascii, suffixes))
        ):
            return None
        literals = {
            prefix + suffix.lower() for prefix in literals for suffix in suffixes
        }
    return literals


def _expand_node(opcode, argument) -> set[str] | None:
    match opcode:
        case syntax.LITERAL:
            return {chr(argument)}
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _expand_sequence(argument[-1])
        case syntax.IN:
            options = [_expand_sequence([member]) for member in argument]
        case syntax.BRANCH:
            options = [*map(_expand_sequence, argument[1])]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT if argument[1] <= 3:
            options = [
                _expand_sequence(list(argument[2]) * repeats)
                for repeats in range(argument[0], argument[1] + 1)
            ]
        case _:
            return None
    return set().union(*options) if all(options) else None


def _build_literals_query(literals: set[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(literals)
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = tuple(query for query in queries if query)
    return AllOf(parts) if len(parts) > 1 else next(iter(parts), None)


def _any_of(queries: Iterable[Query]) -> Query:
    options = tuple(queries)
    return (
        None if not all(options) else AnyOf(options) if len(options) > 1 else options[0]
    )
