"""Test the wildcard automaton against regular expressions, and filter verdicts on synthetic URLs."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from care_trends.llm import queries
from care_trends.llm.url_filter import ALLOW, BLOCK, GlobRule, SiteRule, evaluate_url
from care_trends.llm.wildcards import WildcardAutomaton
from tests.llm.corpus import PAGES_SCHEMA, documents, write_table
from tests.support import collect_sorted_rows

GLOB_TO_REGEX = {
    "a": "a",
    "b": "b",
    "/": "/",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**b": ".*b",
    r"\*": r"\*",
}
GLOBS = st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=6)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(GLOBS, max_size=40),
    st.lists(st.text("ab/*", max_size=8)),
    st.integers(0, 64),
)
def test_finds_first_match_across_machine_word_boundaries(globs, texts, shift):
    automaton = WildcardAutomaton.compile(["x" * (shift + 1), *map("".join, globs)])
    regexes = ["".join(map(GLOB_TO_REGEX.get, glob)) for glob in globs]
    assert automaton.first_match(pa.array(texts, pa.string())).to_pylist() == [
        next(
            (
                n
                for n, regex in enumerate(regexes, start=1)
                if re.fullmatch(regex, text)
            ),
            None,
        )
        for text in texts
    ]


def test_pattern_spanning_multiple_machine_words_matches_without_backtracking():
    automaton = WildcardAutomaton.compile(["*a" * 150 + "b", "é" * 100 + "**"])
    texts = ["a" * 20_000, "a" * 200 + "b", "a" * 149 + "b", "é" * 100]
    assert automaton.first_match(pa.array(texts)).to_pylist() == [None, 0, None, 1]


def test_site_rules_take_precedence_and_use_longest_match(spark, tmp_path):
    cases = [
        (
            "http://a.Example.NET/en/1?x=/#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("x://net/", "net", "/", "net/", BLOCK),
        ("http://a.net?/", "a.net", "", None, BLOCK),
        ("http://a.net:80/", "a.net:80", "/", None, BLOCK),
        ("http://a.net./", "a.net.", "/", None, BLOCK),
        ("http://example.com/x/../%64e/", "example.com", "/x/../%64e/", None, BLOCK),
        ("http://example.net:80/en/", "example.net:80", "/en/", None, ALLOW),
        ("http://planet/a.net/\n", "planet", "/a.net/\n", None, ALLOW),
        ("a://É.org/fr/b://c.net/", "É.org", "/fr/b://c.net/", "org/fr/", ALLOW),
        ("http://casino.org/fr/", "casino.org", "/fr/", "org/fr/", ALLOW),
        ("http://casino.org/de/", "casino.org", "/de/", None, BLOCK),
        ("http://roads.org/casino-x", "roads.org", "/casino-x", None, ALLOW),
        *[(url, "", "", None, ALLOW) for url in (None, "", "example.net/", "://")],
    ]
    pages = [(n, url, None) for n, (url, *_) in enumerate(cases)]
    verdicts_df = queries.url_verdicts(spark, write_table(tmp_path, pages, "pages"))
    actual = collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert actual == [(n, *expected) for n, (_, *expected) in enumerate(cases)]


def test_globs_match_canonical_urls_and_site_rules_are_literal(spark):
    urls = [
        "HTTP://me@Ex%61mple.com.:8080//a/./b/../%50rivate/?K=1#top",
        "x://example.com/a/open",
    ]
    pages_df = documents(spark, [(None, url, None) for url in urls * 2], PAGES_SCHEMA)
    globs = [GlobRule(ALLOW, "*/a/open"), GlobRule(BLOCK, "example.???/a/**")]
    verdicts_df = pages_df.select(
        evaluate_url("url", [SiteRule(BLOCK, "*", "/")], globs).alias("j")
    )
    assert collect_sorted_rows(verdicts_df, "j.canonical_url", "j.verdict") == [
        *[("example.com/a/open", ALLOW)] * 2,
        *[("example.com/a/private/?k=1", BLOCK)] * 2,
    ]
    assert collect_sorted_rows(pages_df.limit(0), evaluate_url("url")) == []


def test_unknown_verdict_raises_value_error():
    with pytest.raises(ValueError, match="verdict"):
        evaluate_url("url", [SiteRule("deny", "net")])
