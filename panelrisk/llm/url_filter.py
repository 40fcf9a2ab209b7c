"""URL-based page filtering that uses only built-in functions and avoids a join.

A small set of manual rules takes precedence. Remaining pages are checked against a blocklist of
any size, using a ``BloomCascade`` over all lookup keys derived from the page URLs.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    call_function,
    coalesce,
    col,
    concat,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from panelrisk.llm.bloom_cascade import MAX_BYTES, with_membership_flag

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TRAILING_DOT_AND_PORT_PATTERN = r"\.?(?::[0-9]*)?\z"

# A domain name has at most this many labels, so longer suffixes cannot be on the blocklist.
_MAX_DNS_LABELS = 127


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` based on the ``url`` column.

    Each ``key`` in ``blocklist`` is either a domain, which also matches its subdomains, or a host
    with an exact path. The longest matching rule applies, with ties broken by rule order. If no
    rule matches, a page is blocked if it is ``listed``. Rules match the host as written, while the
    blocklist ignores credentials, a trailing dot and a port so they cannot be used to bypass it.

    Hosts are ASCII-lowercased for comparison. A null URL, or one without ``://``, has an empty
    host and path and is allowed. Null, empty and duplicate keys are tolerated, and either
    DataFrame may be empty. All rows are kept, including duplicates. Existing columns with the
    added names are overwritten; all others pass through unchanged.
    """
    url = coalesce("url", lit(""))
    parsed_df = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    host, path = col("host"), col("path")

    blocklist_host = substring_index("key", "/", 1)
    domain = _extract_domain(_ascii_lower(blocklist_host))
    normalised_key = concat(domain, substr("key", length(blocklist_host) + 1))
    blocklist_keys = blocklist.filter(domain != "").select(normalised_key.alias("key"))
    flagged_df = with_membership_flag(
        parsed_df,
        _build_blocklist_keys(_extract_domain(host), path),
        blocklist_keys,
        max_bytes,
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_conditions = [(_matches_rule(rule, host, path), rule) for rule in sorted_rules]
    rule_names = (when(condition, rule.name) for condition, rule in rule_conditions)
    verdicts = (when(condition, rule.verdict) for condition, rule in rule_conditions)
    return flagged_df.withColumns(
        {
            "rule": coalesce(*rule_names, lit(None).cast("string")),
            "verdict": coalesce(*verdicts, when(col("listed"), BLOCK).otherwise(ALLOW)),
        }
    )


def _extract_domain(host: Column) -> Column:
    return regexp_replace(
        substring_index(host, "@", -1), _TRAILING_DOT_AND_PORT_PATTERN, ""
    )


def _build_blocklist_keys(host: Column, path: Column) -> Column:
    """Build a page's blocklist lookup keys: its parent domains, its host, and its host plus path."""
    num_labels = least(size(split(host, r"\.")), lit(_MAX_DNS_LABELS))
    suffixes = transform(
        sequence(lit(1), num_labels),
        lambda n: call_function("substring_index", host, lit("."), -n),
    )
    return array_append(suffixes, concat(host, path))


def _matches_rule(rule: UrlRule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
        rule.path
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
