"""Allow or block pages by URL. Rules are compiled into an automaton that evaluates them simultaneously."""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, translate

from tallyhouse.llm.columns import valid_utf8_text
from tallyhouse.llm.execution import apply_to_texts
from tallyhouse.llm.wildcards import WildcardAutomaton, escape
from tallyhouse.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Caps the size of a broadcast automaton, which uses 64 bytes per pattern byte. Larger rule sets need extra passes.
PATTERN_BYTES_PER_PASS = 1_000_000

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"


class SiteRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class GlobRule(NamedTuple):
    """Matches canonical URLs against ``pattern``, using :class:`WildcardAutomaton` syntax.

    The canonical form is ``.host/path?query``, with the dot and question mark always present. The leading dot lets
    ``*.example.com/**`` match both a domain and its subdomains.
    """

    verdict: str
    pattern: str


# Keywords for gambling, adult, pharmacy, spam and advertising hosts, and extensions of non-text files.
_UNWANTED_HOST_WORDS = "casino poker bet bets betting adult porn xxx escort pills viagra spam ads adserver".split()
_BINARY_ENDINGS = "exe apk dmg iso zip rar torrent jpg png gif mp3 mp4".split()

DEFAULT_GLOBS = (
    *(GlobRule(BLOCK, f"*[.-]{word}[.-]**") for word in _UNWANTED_HOST_WORDS),
    *(GlobRule(BLOCK, rf"*/**.{extension}\?**") for extension in _BINARY_ENDINGS),
)


class _RuleOutcome(NamedTuple):
    rule: str | None
    verdict: str
    pattern: str


def _outcomes_by_precedence(
    site_rules: Sequence[SiteRule], glob_rules: Sequence[GlobRule]
) -> Iterator[_RuleOutcome]:
    for rule in sorted(
        site_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW, rule),
    ):
        pattern = f"*.{escape(rule.host.encode().lower().decode())}{escape(rule.path) or '[/?]'}**"
        yield _RuleOutcome(rule.host + rule.path, rule.verdict, pattern)
    for rule in glob_rules:
        yield _RuleOutcome(None, rule.verdict, rule.pattern)


def _batch_rules(outcomes: Iterator[_RuleOutcome]) -> Iterator[list[_RuleOutcome]]:
    """Yield batches of consecutive rules that each fit in one automaton. Always yields at least one batch."""
    batch, batch_bytes = [], 0
    for outcome in outcomes:
        pattern_bytes = len(outcome.pattern.encode())
        if pattern_bytes > PATTERN_BYTES_PER_PASS:
            raise ValueError(
                f"one pattern may take up to {PATTERN_BYTES_PER_PASS} bytes"
            )
        if batch_bytes + pattern_bytes > PATTERN_BYTES_PER_PASS:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(outcome)
        batch_bytes += pattern_bytes
    yield batch


class _RuleMatcher:
    """Matches a batch of rules in precedence order using a single automaton."""

    def __init__(self, outcomes: Sequence[_RuleOutcome]):
        self._automaton = WildcardAutomaton([outcome.pattern for outcome in outcomes])
        self._outcomes = pa.array(
            outcomes, pa.struct([(name, pa.string()) for name in _RuleOutcome._fields])
        )

    def decide(self, canonical_urls: pa.Array) -> pa.StructArray:
        """Return the highest-precedence matching rule for each URL, or null if none matches."""
        return self._outcomes.take(self._automaton.first_match(canonical_urls))


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Extract the ASCII-lowercased host, path and query after the first ``://``. All are empty if it is missing."""
    host, path, query = (regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path, query


def apply_url_rules(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    glob_rules: Sequence[GlobRule] = DEFAULT_GLOBS,
    default: str = ALLOW,
) -> DataFrame:
    """Match each ``url`` against the rules, adding ``host``, ``path``, ``rule``, ``verdict`` and matched ``pattern``.

    The longest matching site rule takes precedence, with ties resolved in favour of blocking, and ``rule`` holds its
    host and path. If no site rule matches, ``rule`` is null and the first matching glob rule applies, falling back to
    ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Long URLs are not truncated. The verdict depends
    only on the URL, so duplicate rows get the same result and nulls in other columns have no effect. Existing columns
    with the output names are overwritten, and empty input gives empty output. No shuffle is required. Rule sets too
    large for one automaton run in multiple passes with ``pages`` materialised in between, so prune columns first.
    """
    if not {default, *(rule.verdict for rule in (*site_rules, *glob_rules))} <= {
        ALLOW,
        BLOCK,
    }:
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}")
    first_batch, *remaining_batches = _batch_rules(
        _outcomes_by_precedence(site_rules, glob_rules)
    )
    host, path, query = url_parts(valid_utf8_text("url"))
    canonical_url = concat(lit("."), host, path, lit("?"), query)

    def match_rules(outcomes: list[_RuleOutcome]) -> Column:
        match_urls = _RuleMatcher(outcomes).decide
        return apply_to_texts(
            pages.sparkSession,
            match_urls,
            canonical_url,
            "rule string, verdict string, pattern string",
        )

    best_match = match_rules(first_batch)
    for outcomes in remaining_batches:
        # Store the intermediate match in ``rule``, which the final result overwrites anyway.
        pages = materialize(pages.withColumn("rule", best_match))
        best_match = coalesce("rule", match_rules(outcomes))
    verdict = coalesce(best_match["verdict"], lit(default))
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": best_match["rule"],
            "verdict": verdict,
            "pattern": best_match["pattern"],
        }
    )
