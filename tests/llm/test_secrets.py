"""All keys, tokens and passwords in this module are synthetic test data."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support import assert_rows_equal, physical_plan, read_table_rows
from tillworks.llm.queries import secret_spans
from tillworks.llm.secrets import (
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tillworks.llm.trigrams import (
    AllOf,
    AnyOf,
    find_candidate_documents,
    build_inverted_index,
    build_trigram_query,
)

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
HEX = "0123456789abcdef"
KNOWN_FORMATS = {
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 12,
    "stripe": "sk_live_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "jwt": ".".join(["eyJ" + "x" * 8] * 3),
}


def reference_row(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def matches_query(text: str, query) -> bool:
    if query is None or isinstance(query, str):
        return (query or "") in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(text, subquery) for subquery in query[0]
    )


def test_spans_match_reference_regex_scan(spark, cluster_like, tmp_path, medium_dir):
    rng = random.Random(1)
    fragments = [
        "token",
        "SECRET",
        "api_key",
        "ApiKey",
        "passwd",
        "toKen",
        "to\u212aen",
        "=",
        ": ",
        ' = "',
        "'",
        " ",
        "\n",
        "😀",
        "İ",
    ]
    fragments += ["AKIA", "A1B2C3D", HEX[:8], "x" * 11]
    fuzz_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    edge_cases = [
        f"token=secret: {HEX}",
        HEX,
        HEX[1:],
        "AKIA" + "Z" * 13,
        "AKIA" + "Z" * 14,
        f"é {HEX} " * 20_000,
        "a" * 10**6,
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *fuzz_texts,
        *edge_cases,
        *(row["text"] for row in read_table_rows(medium_dir, "documents")),
    ]
    rows = [
        *enumerate(texts),
        (None, f"token={HEX}"),
        (4, f"Passwd:{HEX}"),
        (4, f"Passwd:{HEX}"),
    ]
    result = secret_spans(
        spark,
        corpus.write_parquet_tables(tmp_path, documents=corpus.documents_table(rows)),
    )
    assert_rows_equal(result, [reference_row(*row) for row in rows])
    assert "Python" not in physical_plan(result)


def test_assignment_span_covers_full_match(spark, tmp_path):
    rows = [(1, f'😀 Token = "{HEX}"'), (2, f"AKIA{'Z' * 14}SECRET:{'x' * 12}")]
    result = secret_spans(
        spark,
        corpus.write_parquet_tables(tmp_path, documents=corpus.documents_table(rows)),
    )
    expected = ["assign:2:27,hex:11:27", "access:0:24,assign:18:37"]
    assert_rows_equal(
        result.select("spans", "base_sha256"),
        [(s, hashlib.sha256(s.encode()).hexdigest()) for s in expected],
    )


def test_detects_known_secret_formats(spark):
    texts = {kind: f"use {token} now" for kind, token in KNOWN_FORMATS.items()}
    texts |= {
        "url_password": "db://me:xyzzy@host",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nxyzzy-----END",
    }
    rows = find_secrets(corpus.documents(spark, enumerate(texts.values()))).collect()
    secrets = {
        secret.kind: row.text[secret.start : secret.end]
        for row in rows
        for secret in row.secrets
    }
    assert secrets == KNOWN_FORMATS | {"url_password": "xyzzy", "private_key": "xyzzy"}


def test_overlapping_and_adjacent_secrets_share_one_mask(spark):
    expected_by_text = {
        f'😀 token = "x{HEX}x{HEX}" and {HEX}': '😀 token = "#" and #',
        f"{HEX}AKIA{'Z' * 14} é\n": "# é\n",
        HEX: "#",
        **{text: text for text in corpus.EDGE_CASE_TEXTS},
    }
    redacted = redact_secrets(
        corpus.documents(spark, enumerate(expected_by_text)), mask="#"
    )
    assert_rows_equal(
        redacted.select("doc_id", "text"), [*enumerate(expected_by_text.values())]
    )


def test_scans_only_index_candidates_unless_rule_has_no_trigrams(spark):
    documents = corpus.documents(
        spark, [(1, "key-11 222"), (2, "key-33 444"), (3, "KEY 555")]
    )
    index = build_inverted_index(documents.filter("doc_id <> 2"))
    assert_rows_equal(
        find_candidate_documents(index, {"key": build_trigram_query(r"key-\d+")}),
        [(1, ["key"])],
    )
    result = find_secrets(
        documents,
        [SecretRule("key", r"key-\d+"), SecretRule("pin", r"\d{3}")],
        index=index,
    )
    assert_rows_equal(
        result.select("doc_id", "secrets.kind"),
        [(1, ["key", "pin"]), (2, ["pin"]), (3, ["pin"])],
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z]+", AllOf(("aki", "kia"))),
        ("ab[cd]", AnyOf(("abc", "abd"))),
        ("(abc|def).*ghi", AllOf((AnyOf(("abc", "def")), "ghi"))),
        ("(abc)+x*", "abc"),
        *(
            (pattern, None)
            for pattern in (
                "[0-9a-f]{16,}",
                "abc|x",
                "(abc)*",
                "(abc)?",
                "a[^b]c",
                "äöü",
                r"\p{L}abc",
            )
        ),
    ],
)
def test_builds_trigram_query_from_pattern(pattern, query):
    assert repr(build_trigram_query(pattern)) == repr(query)


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in DEFAULT_RULES[:7]),
        r"a(bc){0,2}d{2,}e?fg",
        r"\b(x|yz+)[^ab]abc(?!q)(de|)f",
        r"a[b-d]{2}ef",
    ],
)
@settings(deadline=None, max_examples=40, derandomize=True, database=None)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert matches_query(
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))),
        build_trigram_query(pattern),
    )
