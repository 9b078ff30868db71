"""Tests for URL filters against a brute-force reference implementation. All URLs are synthetic."""

import random
import re

import pytest

from setwarden.llm import urls
from setwarden.llm.queries import URL_RULES
from tests.helpers import create_df
from tests.llm.helpers import collect_and_check_rows, documents

PAGES = "page_id BIGINT, url STRING"
RULES = "verdict STRING, host STRING, path STRING"


def reference_url_verdict(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (
            len(suffix + prefix),
            verdict == "block",
            len(suffix),
            suffix + prefix,
            verdict,
        )
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def assert_verdicts_match_reference(result_df, page_urls, rules):
    actual = [
        (row["host"], row["path"], row["rule"], row["verdict"])
        for row in collect_and_check_rows(result_df)
    ]
    assert actual == [reference_url_verdict(url, rules) for url in page_urls]


def test_edge_case_urls_with_default_rules(spark):
    page_urls = [None, "", "example.net/", "://", "http://example.net", "http://net/"]
    page_urls += [
        "HTTP://A.Example.NET/en/",
        "http://example.net/EN/",
        "http://myexample.net/en/",
    ]
    page_urls += ["x://É.org/fr/?a=://b.net/", "http://example.net:80/"]
    page_urls += ["http://a.net?/x", "a://b.net#/"]
    page_urls += ["http://" + "a." * 50_000 + "example.com/de/" + "b/" * 50_000] * 2
    pages_df = documents(spark, enumerate(page_urls), PAGES)
    assert_verdicts_match_reference(
        urls.apply_url_rules(pages_df, urls.create_rules_df(spark, URL_RULES)),
        page_urls,
        URL_RULES,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, urls.MAX_BROADCAST_BYTES])
def test_hash_prefix_collisions_are_resolved_by_full_digest(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(urls, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, 5)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(200)
    ]
    page_urls = ["http://" + "".join(generate_host_and_path()) for _ in range(1_500)]
    rules_df = create_df(
        spark,
        RULES,
        [*rules, (None, "a", "/"), ("block", None, "/"), ("block", "", "")],
    )
    pages_df = documents(spark, enumerate(page_urls), PAGES)
    assert_verdicts_match_reference(
        urls.apply_url_rules(pages_df, rules_df, prefix_bytes=1), page_urls, rules
    )


def test_empty_rules_use_default_verdict_and_empty_pages_return_no_rows(spark):
    pages_df = documents(spark, [(1, "http://a.net/")], PAGES)
    empty_rules_df = create_df(spark, RULES, [])
    assert (
        collect_and_check_rows(
            urls.apply_url_rules(pages_df, empty_rules_df, urls.BLOCK)
        )[0]["verdict"]
        == "block"
    )
    assert (
        collect_and_check_rows(
            urls.apply_url_rules(
                pages_df.limit(0), urls.create_rules_df(spark, URL_RULES)
            )
        )
        == []
    )
