import random

import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.support import assert_rows_equal, physical_plan, read_table_rows
from tillworks.llm.queries import URL_RULES, url_verdicts
from tillworks.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls

EXPECTED_BY_URL = {
    "HTTP://WWW.Example.COM/en/1?a=/b#c": (
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        ALLOW,
    ),
    "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
    "https://example.com/en": ("example.com", "/en", "com/", ALLOW),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "https://example.com?/en/": ("example.com", "", None, ALLOW),
    "https://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
    "x://É.net/fr/\n://y": ("É.net", "/fr/\n://y", "net/fr/", BLOCK),
    "example.net/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def test_classifies_known_urls(spark):
    result = classify_urls(
        spark.createDataFrame([(url,) for url in EXPECTED_BY_URL] * 2, "url string"),
        URL_RULES,
    )
    assert_rows_equal(
        result, [(url, *expected) for url, expected in EXPECTED_BY_URL.items()] * 2
    )


def test_verdicts_match_reference_sql(spark, tmp_path, medium_dir):
    long_url = f"http://{'a.' * 100_000}net/es/{'b/' * 100_000}"
    urls = [
        *EXPECTED_BY_URL,
        long_url,
        *(page["url"] for page in read_table_rows(medium_dir, "pages")),
    ]
    pages = pa.table(
        {"page_id": [None, *range(len(urls) - 1)], "url": urls, "html": urls}
    )
    data_dir = corpus.write_parquet_tables(tmp_path, pages=pages)
    result = url_verdicts(spark, data_dir)
    corpus.assert_matches_reference_sql(url_verdicts, result, data_dir)
    assert "Exchange" not in physical_plan(result) and "html" not in physical_plan(
        result
    )


@pytest.mark.parametrize("max_trie_chars", [10**6, 150])
def test_trie_lookup_matches_brute_force(spark, max_trie_chars):
    rng = random.Random(4)

    def random_host_and_path(max_path_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *random_host_and_path(4)) for _ in range(60)
    ]
    expected = []
    for host, path in (random_host_and_path(7) for _ in range(2000)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        ranked = [
            (len(rule.host + rule.path), rule.verdict, rule.host + rule.path)
            for rule in matching_rules
        ]
        _, verdict, rule = max(ranked, default=(0, BLOCK, None))
        expected.append((f"http://{host}{path}", host, path, rule, verdict))
    pages = spark.createDataFrame([row[:1] for row in expected], "url string")
    assert_rows_equal(
        classify_urls(pages, rules, default=BLOCK, max_trie_chars=max_trie_chars),
        expected,
    )


def test_preserves_other_columns_and_handles_empty_input_or_rules(spark):
    pages = corpus.with_conflicting_columns(
        spark.sql("SELECT 'http://a.net/es/' AS url, 1 AS HOST, 2 AS verdict")
    )
    corpus.assert_conflicting_columns_preserved(classify_urls(pages, URL_RULES))
    assert_rows_equal(
        classify_urls(pages, []).select("host", "verdict"), [("a.net", ALLOW)]
    )
    assert classify_urls(pages.limit(0), URL_RULES).isEmpty()
