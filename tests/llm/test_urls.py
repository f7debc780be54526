import random
import re

import pytest

from tablewright.llm import queries, urls
from tablewright.sources.tables import create_small_df
from tests.llm.corpus import ascii_lower, with_conflicting_columns
from tests.support import assert_rows_equal, rows_of, table

PAGES_SCHEMA = "page_id long, url string"


def brute_force_url_filter(url, allow, block):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host, matches = ascii_lower(host), []
    for rule in (*allow, *block):
        rule_host = rule.partition("/")[0]
        if f".{host}".endswith(f".{rule_host}") and path.startswith(
            rule[len(rule_host) :]
        ):
            matches.append((len(rule), rule in block, len(rule_host), rule))
    _, is_blocked, _, rule = max(matches, default=(0, False, 0, None))
    return host, path, rule, "block" if is_blocked else "allow"


def test_edge_case_urls_match_brute_force(spark):
    page_urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://example.org",
        "http://example.org?x=/es/",
        "http://ORG/",
    ]
    page_urls += [
        "HTTP://WWW.Example.ORG/es/",
        "http://example.org/ES/",
        "x://example.org/es",
        "x://badexample.org/es/",
    ]
    page_urls += [
        "x://example.org/en/1",
        "x://example.org/en/19/a#b",
        "x://example.org/en/2",
        "x://example.org:80/es/",
    ]
    page_urls += [
        "a://b://example.org/es/",
        "x://É.com/de/\n",
        "x://.com//de/",
        "x://a.com/fr/" + "a/" * 50_000,
        None,
    ]
    rules = urls.build_rule_table(
        spark, [*queries.ALLOWED_URLS, None], queries.BLOCKED_URLS
    )
    pages = with_conflicting_columns(
        create_small_df(spark, [(None, url) for url in page_urls], PAGES_SCHEMA),
        "Host",
        "rule",
    )
    result = urls.classify_urls(pages, rules).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert_rows_equal(
        result,
        [
            (
                url,
                *brute_force_url_filter(
                    url, queries.ALLOWED_URLS, queries.BLOCKED_URLS
                ),
            )
            for url in page_urls
        ],
    )


@pytest.mark.parametrize(
    "trie_bytes", [urls.MAX_TRIE_BYTES, 200], ids=["one trie", "several tries"]
)
def test_longest_matching_rule_takes_precedence(spark, trie_bytes):
    rng = random.Random(6)

    def random_host_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host + "".join(
            rng.choices(["/", "/a", "/ab", "/b"], k=rng.randint(0, 3))
        )

    allow, block = ([random_host_path() for _ in range(40)] for _ in range(2))
    page_urls = [f"https://{random_host_path()}" for _ in range(600)]
    rules = urls.build_rule_table(spark, allow, block)
    pages = create_small_df(spark, enumerate(page_urls), PAGES_SCHEMA)
    result = urls.classify_urls(pages, rules, keep=["page_id"], trie_bytes=trie_bytes)
    assert_rows_equal(
        result,
        [
            (page_id, *brute_force_url_filter(url, allow, block))
            for page_id, url in enumerate(page_urls)
        ],
    )


def test_bare_hosts_and_default_verdict(spark):
    pages = create_small_df(
        spark,
        enumerate(["x://me@example.org.:80/a", "x://example.org@example.net/"]),
        PAGES_SCHEMA,
    )
    result = urls.classify_urls(
        pages,
        urls.build_rule_table(spark, allow=["Example.org"]),
        default="block",
        bare_hosts=True,
    )
    assert_rows_equal(
        result.select("page_id", "rule", "verdict"),
        [(0, "example.org", "allow"), (1, None, "block")],
    )


def test_handles_empty_input_and_rejects_invalid_verdicts(spark):
    pages = create_small_df(spark, [(1, "x://a/b")], PAGES_SCHEMA)
    assert (
        rows_of(
            urls.classify_urls(
                pages.limit(0), urls.build_rule_table(spark, block=["a"])
            )
        )
        == []
    )
    assert rows_of(
        urls.classify_urls(pages, urls.build_rule_table(spark), keep=[])
    ) == [("a", "/b", None, "allow")]
    with pytest.raises(ValueError, match="verdict"):
        urls.classify_urls(
            pages, create_small_df(spark, [("a", None)], "rule string, verdict string")
        )


def test_url_verdicts_on_sample_data(spark, sample_dir):
    rule_lists = queries.ALLOWED_URLS, queries.BLOCKED_URLS
    expected = [
        (page.page_id, *brute_force_url_filter(page.url, *rule_lists))
        for page in table(sample_dir, "pages")
    ]
    assert_rows_equal(queries.url_verdicts(spark, sample_dir), expected)
