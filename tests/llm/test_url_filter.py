"""URL filter tests. All URLs are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from curbcast.errors import InvalidSettingError
from curbcast.llm.globs import NO_MATCH, GlobAutomaton, escape
from curbcast.llm.queries import SITE_VERDICTS, url_verdicts
from curbcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    MAX_PATTERN_BYTES,
    UrlRule,
    classify_urls,
    build_site_rules,
)
from curbcast.runtime import create_local_dataframe
from tests.llm.texts import get_physical_plan

URLS = [
    None,
    "",
    "example.com/en/",
    "://com/",
    "http://example.com",
    "http://example.com?next=/en/",
    "HTTP://WWW.Example.COM/en/a?b#c",
    "http://awww.example.com/en/",
    "http://a.b.www.example.com/en/x",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://telecom/",
    "http://example.com:80/en/",
    "http://user@example.com/en/",
    "http://a.org/b.net/es/",
    "http://a.org/?u=http://b.net/es/",
    "http://É.NET/es/ñ\nx",
    "http://a.net/fr",
    "http://a.net/fr/" + "x" * 5000,
    "http://casino.example.com/de/",
]


def glob_to_regex(glob):
    wildcards = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    return "".join(
        wildcards.get(token) or re.escape(token[-1])
        for token in re.findall(r"\*\*|\\.|.", glob)
    )


def plain_verdict(url):
    _, _, rest = (url or "").partition("://")
    host, slash, path = re.split("[?#]", rest)[0].partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_sites = [
        site
        for site in SITE_VERDICTS
        if f".{host}".endswith("." + site.split("/")[0])
        and path.startswith(site[site.index("/") :])
    ]
    rule = max(matching_sites, key=len, default=None)
    return host, path, rule, SITE_VERDICTS.get(rule, ALLOW)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab/é*?\\", max_size=9), max_size=40),
    st.lists(st.text("ab/é😀*", max_size=8), max_size=20),
)
def test_glob_automaton_matches_regex_reference(globs, texts):
    expected = [
        next(
            (
                i
                for i, glob in enumerate(globs)
                if re.fullmatch(glob_to_regex(glob), text)
            ),
            NO_MATCH,
        )
        for text in texts
    ]
    assert (
        GlobAutomaton(globs).first_match(pa.array(texts, pa.string())).tolist()
        == expected
    )


def test_patterns_match_across_bitset_word_boundaries():
    globs = [f"*.site{i}.org/{'p' * (i % 90)}?/**" for i in range(500)]
    texts = [f"www.site{i}.org/{'p' * (i % 90)}é/a/b" for i in range(500)]
    automaton = GlobAutomaton([*globs, escape("a*?\\")])
    assert automaton.first_match(pa.array([*texts, "a*?\\", "abc\\"])).tolist() == [
        *range(501),
        NO_MATCH,
    ]


def test_query_applies_longest_site_rule_and_falls_back_to_wildcards(spark, tmp_path):
    pages = create_local_dataframe(
        spark,
        enumerate([*URLS, "http://casino.example.org/"]),
        "page_id long, url string",
    )
    pages.withColumns({"html": lit("unread"), "rule": lit(1)}).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts = url_verdicts(spark, tmp_path)
    *rows, blocked_row = sorted(verdicts.collect())
    assert [row[1:5] for row in rows] == list(map(plain_verdict, URLS))
    assert blocked_row[3:] == (None, BLOCK, "gambling")
    assert "Exchange" not in get_physical_plan(
        verdicts
    ) and "html" not in get_physical_plan(verdicts)


def test_handles_duplicate_rows_bare_hosts_and_default_verdict(spark):
    pages = create_local_dataframe(
        spark,
        [("http://a.org",), ("http://a.org",), ("http://a.organic/",)],
        "url string",
    )
    classified_df = classify_urls(
        pages, build_site_rules({"A.org": ALLOW}), default=BLOCK
    )
    assert [row.verdict for row in classified_df.collect()] == [ALLOW, ALLOW, BLOCK]
    assert {row.verdict for row in classify_urls(pages, []).collect()} == {ALLOW}
    assert classify_urls(pages.limit(0), []).collect() == []


@pytest.mark.parametrize(
    "rule",
    [UrlRule("x", "maybe", ("a",)), UrlRule("x", BLOCK, ("a" * MAX_PATTERN_BYTES,))],
)
def test_rejects_invalid_rules(spark, rule):
    with pytest.raises(InvalidSettingError):
        classify_urls(create_local_dataframe(spark, [], "url string"), [rule])
