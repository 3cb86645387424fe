"""URL filtering with allow and block rules.

Spark normalizes each URL to a canonical host and path. A glob automaton then evaluates all rules in a single pass
over it. Matching reads only the URL column and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, regexp_extract

from curbcast.errors import InvalidSettingError
from curbcast.llm.columns import ascii_lower, sanitize_text
from curbcast.llm.globs import NO_MATCH, GlobAutomaton, escape
from curbcast.llm.workers import with_arrow_columns

ALLOW, BLOCK = "allow", "block"

# The automaton is broadcast and uses 64 bytes of memory per pattern byte.
MAX_PATTERN_BYTES = 1 << 19


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the canonical URLs, such as ``www.example.com/en/index.html``, that match one of ``globs``."""

    name: str
    verdict: str
    globs: tuple[str, ...]


# URL categories that rarely contain useful training text.
BLOCKLIST_RULES = (
    UrlRule("adult", BLOCK, ("*porn**", "*.xxx", "*.xxx/**")),
    UrlRule("gambling", BLOCK, ("*casino**", "*betting**")),
    UrlRule("pharmacy spam", BLOCK, ("*viagra**", "*-pills**")),
    UrlRule(
        "advertising",
        BLOCK,
        ("ads.**", "*.ads.**", "ads-**", "*.ads-**", "*adserver**"),
    ),
    UrlRule(
        "account page",
        BLOCK,
        ("**/login", "**/login/**", "**/checkout/**", "**/wp-admin/**"),
    ),
    UrlRule("download", BLOCK, ("*/**.exe", "*/**.apk", "*/**.iso", "*/**.zip")),
)


def build_site_rules(verdicts: Mapping[str, str]) -> list[UrlRule]:
    """Build rules from ``host/path`` entries. Longer entries take precedence, with ties broken by input order.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path.
    """
    rules = []
    for site in sorted(verdicts, key=len, reverse=True):
        host, slash, path = site.partition("/")
        escaped_host = escape(host.encode().lower().decode())
        suffixes = [f"/{escape(path)}**"] if slash else ["", "/**"]
        globs = tuple(
            subdomain + escaped_host + suffix
            for subdomain in ("", "*.")
            for suffix in suffixes
        )
        rules.append(UrlRule(site, verdicts[site], globs))
    return rules


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path from a URL, dropping the query and fragment.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. Both parts are empty
    if the URL has no ``://``.
    """
    pattern = "://([^/?#]*)([^?#]*)"
    return ascii_lower(regexp_extract(url, pattern, 1)), regexp_extract(url, pattern, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, the name of the first matching ``rule``, and its ``verdict``.

    If no rule matches, ``rule`` is null and the verdict is ``default``. A null URL has an empty host and path.
    All rows are kept, including duplicates, and existing columns with these four names are replaced.
    """
    if unknown := {default, *(rule.verdict for rule in rules)} - {ALLOW, BLOCK}:
        raise InvalidSettingError(
            f"a verdict is {ALLOW} or {BLOCK}, not {', '.join(sorted(unknown))}"
        )
    globs = [glob for rule in rules for glob in rule.globs]
    if sum(len(glob.encode()) + 1 for glob in globs) > MAX_PATTERN_BYTES:
        raise InvalidSettingError(
            f"the rules exceed {MAX_PATTERN_BYTES} bytes; join long lists of plain hosts instead"
        )

    automaton = pages.sparkSession.sparkContext.broadcast(GlobAutomaton(globs))
    rule_names = pa.array(
        [*(rule.name for rule in rules for _ in rule.globs), None], pa.string()
    )
    verdicts = pa.array(
        [*(rule.verdict for rule in rules for _ in rule.globs), default]
    )

    def match_rules(canonical_urls: pa.Array) -> tuple[pa.Array, pa.Array]:
        match_indices = automaton.value.first_match(canonical_urls)
        match_indices = np.where(
            match_indices == NO_MATCH, len(rule_names) - 1, match_indices
        )
        return rule_names.take(match_indices), verdicts.take(match_indices)

    host, path = parse_host_and_path(sanitize_text(url_col))
    parsed = pages.withColumns({"host": host, "path": path})
    return with_arrow_columns(
        parsed, [concat("host", "path")], "rule string, verdict string", match_rules
    )
