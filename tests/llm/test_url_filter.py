"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from tallyhouse.llm import queries, url_filter
from tallyhouse.llm.url_filter import ALLOW, BLOCK, GlobRule, SiteRule, apply_url_rules
from tallyhouse.llm.wildcards import WildcardAutomaton, escape
from tallyhouse.scratch import create_small_df
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    get_physical_plan,
    fetch_sorted_sql_rows,
    with_conflicting_columns,
)

GLOB_TO_REGEX = {
    "*a": "[^/?]*a",
    "**b": ".*b",
    "?": "[^/?]",
    **{token: token for token in (*"abé/", "[a/]", r"\?")},
}


def build_pages_df(spark, urls):
    return create_small_df(spark, enumerate(urls), "page_id long, url string")


@pytest.mark.parametrize("seed", range(10))
def test_automaton_agrees_with_sequential_regex_matching(seed):
    rng = random.Random(seed)
    patterns = [
        rng.choices(list(GLOB_TO_REGEX), k=rng.randrange(7)) for _ in range(15 * seed)
    ]
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, pattern))) for pattern in patterns
    ]
    strings = [
        "".join(rng.choices("aabbé/?", k=rng.randrange(9))) for _ in range(1_000)
    ]
    expected = [
        next((n for n, regex in enumerate(regexes) if regex.fullmatch(text)), None)
        for text in strings
    ]
    assert (
        WildcardAutomaton(list(map("".join, patterns)))
        .first_match(pa.array(strings))
        .to_pylist()
        == expected
    )


def test_pattern_spanning_machine_words_matches_without_backtracking():
    automaton = WildcardAutomaton(["*a" * 100 + "b", escape("[*?\\]") + "*"])
    strings = pa.array(["a" * 5_000, "a" * 5_000 + "b", "a" * 99 + "b", "[*?\\]rest"])
    assert automaton.first_match(strings).to_pylist() == [None, 0, None, 1]


@pytest.mark.parametrize("pattern_bytes", [url_filter.PATTERN_BYTES_PER_PASS, 60])
def test_applies_longest_site_rule_then_falls_back_to_globs(
    spark, monkeypatch, pattern_bytes
):
    monkeypatch.setattr(url_filter, "PATTERN_BYTES_PER_PASS", pattern_bytes)
    cases = {
        "HTTP://WWW.Example.COM/en/a?x=/b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "https://casino.example.com/fr/": ("casino.example.com", "/fr/", "com/", ALLOW),
        "https://example.com?/en/": ("example.com", "", None, ALLOW),
        "https://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
        "x://net/es/http://y\n/": ("net", "/es/http://y\n/", "net/es/", BLOCK),
        "https://É.example.org/x.net/fr/": ("É.example.org", "/x.net/fr/", None, ALLOW),
        "https://big-casino.example.org/": ("big-casino.example.org", "/", None, BLOCK),
        "https://roads.example.org/my-casino-trip": (
            "roads.example.org",
            "/my-casino-trip",
            None,
            ALLOW,
        ),
        "https://example.org/a/b.exe?v=1": ("example.org", "/a/b.exe", None, BLOCK),
        f"https://example.org/{'a' * 30_000}.zip": (
            "example.org",
            f"/{'a' * 30_000}.zip",
            None,
            BLOCK,
        ),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    verdicts_df = apply_url_rules(
        with_conflicting_columns(build_pages_df(spark, [*cases, *cases])),
        queries.SITE_RULES,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            verdicts_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == [*cases.values()] * 2


def test_tied_site_rules_block_first_glob_wins_and_default_applies_last(spark):
    pages_df = build_pages_df(
        spark, ["a://example.org/", "a://example.net/?id=1", "a://example.net/"]
    )
    site_rules = [SiteRule(ALLOW, "org"), SiteRule(BLOCK, "org")]
    verdicts_df = apply_url_rules(
        pages_df,
        site_rules,
        [GlobRule(ALLOW, r"**\?id=*"), GlobRule(BLOCK, "**1")],
        default=BLOCK,
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict") == [
        (0, BLOCK),
        (1, ALLOW),
        (2, BLOCK),
    ]
    assert (
        collect_sorted_rows(apply_url_rules(pages_df, [], []), "verdict")
        == [(ALLOW,)] * 3
    )
    assert apply_url_rules(pages_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages_df, default="maybe")


def test_url_verdicts_query_matches_sql_without_shuffle_or_html_scan(
    spark, sample_tables
):
    result_df = queries.url_verdicts(spark, sample_tables)
    expected = fetch_sorted_sql_rows(
        queries.LONGEST_SITE_RULE_SQL, sample_tables, "pages"
    )
    assert collect_sorted_rows(result_df, "page_id", "host", "path", "rule") == expected
    assert not re.search("Exchange|html", get_physical_plan(result_df))
