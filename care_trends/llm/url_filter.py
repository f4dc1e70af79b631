"""Allow or block pages by URL, using rules compiled into bit-parallel automata.

Site rules are first matched against the raw host and path. If none matches, the site rules and then
the glob rules are matched against the canonical URL, so that ports, percent-encoding and other
obfuscation cannot bypass them. No shuffle is required.
"""

import posixpath
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

from care_trends.llm.arrays import sliced_udf, make_struct_array
from care_trends.llm.frames import ascii_lower, sanitise_text
from care_trends.llm.wildcards import WildcardAutomaton, escape

ALLOW, BLOCK = "allow", "block"

# Rules are serialised with the tasks; this much rule text compiles to 64 MB of bitmasks.
MAX_RULE_BYTES = 1024 * 1024


class SiteRule(NamedTuple):
    """Matches a path prefix on a host and its subdomains. The longest matching rule wins."""

    verdict: str
    host: str
    path: str = "/"


class GlobRule(NamedTuple):
    """Matches a glob against the full canonical URL, ``host/path?query``. The first match wins."""

    verdict: str
    pattern: str


# Hostname keywords that indicate gambling, pharmacy, adult, spam and advertising sites.
BLOCKED_HOST_WORDS = (
    "casino poker bets betting pills viagra adult porn xxx spam ads".split()
)

# URL patterns for executables, archives and login pages, which contain no prose.
BLOCKED_PAGE_GLOBS = (
    "*/**.exe",
    "*/**.apk",
    "*/**.zip",
    "*/wp-admin/**",
    "*/wp-login.php**",
)

BLOCKLIST = tuple(
    GlobRule(BLOCK, f"{prefix}{word}{separator}*/**")
    for word in BLOCKED_HOST_WORDS
    for prefix in ("", "*.", "*-")
    for separator in ".-"
) + tuple(GlobRule(BLOCK, pattern) for pattern in BLOCKED_PAGE_GLOBS)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_VERDICT_SCHEMA = """host string, path string, rule string, verdict string, canonical_url string,
    glob string"""


def evaluate_url(
    url: Column | str,
    site_rules: Sequence[SiteRule] = (),
    glob_rules: Sequence[GlobRule] = BLOCKLIST,
) -> Column:
    """Return a struct of the ``verdict``, the matching site ``rule`` and ``glob``, and URL parts.

    ``host`` follows the first ``://`` and is ASCII-lowercased; ``path`` ends at the first ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. URLs that match no rule are allowed.
    Ties between site rules of equal length are broken by list order. ``rule`` is the site rule that
    matches the raw URL, and ``glob`` is the first site or glob pattern matching the canonical URL.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in (*site_rules, *glob_rules)):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    if not all(rule.path.startswith("/") for rule in site_rules):
        raise ValueError("a site rule's path must start with a slash")
    raw_url_rules = [
        (
            rule.host + rule.path,
            rule.verdict,
            f"{prefix}{escape(rule.host.lower() + rule.path)}**",
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
        for prefix in ("", "*.")
    ]
    site_globs = (
        GlobRule(verdict, pattern.lower()) for _, verdict, pattern in raw_url_rules
    )
    site_matcher = _RuleSet(raw_url_rules)
    glob_matcher = _RuleSet(
        (rule.pattern, rule.verdict, rule.pattern)
        for rule in (*site_globs, *glob_rules)
    )

    def evaluate_batch(paths: pa.Array, hosts: pa.Array, queries: pa.Array) -> pa.Array:
        url_parts = list(zip(hosts.to_pylist(), paths.to_pylist(), queries.to_pylist()))
        canonical = pa.array([canonicalise_url(*parts) for parts in url_parts])
        rule, verdict = site_matcher.apply(
            pa.array([host + path for host, path, _ in url_parts])
        )
        glob, glob_verdict = glob_matcher.apply(canonical)
        verdict = verdict.fill_null(glob_verdict).fill_null(ALLOW)
        return make_struct_array(
            host=hosts,
            path=paths,
            rule=rule,
            verdict=verdict,
            canonical_url=canonical,
            glob=glob,
        )

    host, path, query = (
        regexp_extract(sanitise_text(url), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return sliced_udf(evaluate_batch, _VERDICT_SCHEMA)(path, ascii_lower(host), query)


def canonicalise_url(host: str, path: str, query: str) -> str:
    """Return the lowercased, percent-decoded URL.

    Removes user info, the port, trailing dots in the host, dot segments and duplicate slashes.
    """
    hostname = unquote(re.sub(r":[0-9]*\Z", "", host.rpartition("@")[2])).rstrip(".")
    path = unquote(path)
    normalised_path = posixpath.normpath("/" + path.lstrip("/"))
    if normalised_path != "/" and path.endswith(("/", "/.", "/..")):
        normalised_path += "/"
    return (hostname + normalised_path + unquote(query)).lower()


class _RuleSet:
    """A matcher compiled from ``(name, verdict, pattern)`` rules in order of precedence."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        names, verdicts, patterns = list(zip(*rules)) or ((), (), ())
        if sum(len(pattern.encode()) + 1 for pattern in patterns) > MAX_RULE_BYTES:
            raise ValueError(
                f"over {MAX_RULE_BYTES} bytes of rules: apply them in several passes"
            )
        self.names = pa.array(names, pa.string())
        self.verdicts = pa.array(verdicts, pa.string())
        self.automaton = WildcardAutomaton.compile(patterns)

    def apply(self, urls: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the name and verdict of each URL's first matching rule, or nulls if none match."""
        matches = self.automaton.first_match(urls)
        return self.names.take(matches), self.verdicts.take(matches)
