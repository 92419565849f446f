"""Column expressions for parsing URLs and matching them against allow and block rules."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# A top-level domain, or a common second-level domain under a country-code TLD.
_PUBLIC_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*)"


class Rule(NamedTuple):
    """An allow or block rule for paths with the prefix ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if missing."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if missing."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def extract_public_suffix(host: Column) -> Column:
    """Extract a host's public suffix, such as ``de`` or ``co.uk``."""
    return F.regexp_extract(
        _normalize_host(host), rf"(?:^|\.)({_PUBLIC_SUFFIX_PATTERN})$", 1
    )


def extract_registered_domain(host: Column) -> Column:
    """Extract a host's registered domain: its public suffix plus the preceding label."""
    return F.regexp_extract(
        _normalize_host(host), rf"(?:^|\.)((?:[^.]*\.)?{_PUBLIC_SUFFIX_PATTERN})$", 1
    )


def find_longest_matching_rule(
    host: Column, path: Column, rules: Sequence[Rule]
) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, or null. Ties prefer the longer host, then block."""
    if unknown_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"Unknown verdicts: {sorted(unknown_verdicts)}")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _normalize_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?$", "")
