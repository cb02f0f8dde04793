"""Column expressions for parsing URLs and matching them against curated allow and block rules."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Top-level domains are implicit suffixes and need not be listed.
PUBLIC_SUFFIXES = """ac.uk co.uk gov.uk org.uk com.au edu.au gov.au net.au org.au co.nz ac.jp co.jp ne.jp or.jp co.kr com.cn
    com.tw com.hk com.sg co.in co.id co.il co.za com.tr com.br com.ar com.mx blogspot.com github.io herokuapp.com
    netlify.app pages.dev wordpress.com""".split()

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"^([0-9.]+|\[.*\])$"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path, without the query or fragment; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def normalize_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot, none of which identifies a different site."""
    return F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")


def extract_public_suffix(
    hostname: Column, suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> Column:
    """Return the longest matching suffix, falling back to the top-level domain; empty for IP addresses.

    As in the Public Suffix List, ``*.ck`` matches any name directly under ``ck``, and ``!www.ck`` is an exception.
    """
    return F.when(hostname.rlike(_IP_ADDRESS_PATTERN), "").otherwise(
        _extract_trailing_labels(hostname, suffixes, more=0)
    )


def extract_registered_domain(
    hostname: Column, suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> Column:
    """Return the public suffix plus the preceding label. IP addresses are returned unchanged."""
    return F.when(hostname.rlike(_IP_ADDRESS_PATTERN), hostname).otherwise(
        _extract_trailing_labels(hostname, suffixes, more=1)
    )


def match_longest_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    """Return a struct of the longest matching ``rule`` (host plus path) and its ``verdict``; null if none matches.

    Block rules take precedence over other rules of the same length.
    """
    cases = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _extract_trailing_labels(
    hostname: Column, suffixes: Collection[str], more: int
) -> Column:
    suffix_groups = defaultdict(list)
    for entry in suffixes:
        name = entry.lstrip("!*.")
        is_exception = entry.startswith("!")
        suffix_groups[
            is_exception, entry.count(".") + 1 - is_exception, name.count(".") + 1
        ].append(name)
    # Match exception rules first, then the remaining rules from longest to shortest suffix.
    cases = (
        F.when(
            F.substring_index(hostname, ".", -num_labels).isin(names),
            F.substring_index(hostname, ".", -depth - more),
        )
        for (_, depth, num_labels), names in sorted(suffix_groups.items(), reverse=True)
    )
    return F.coalesce(*cases, F.substring_index(hostname, ".", -1 - more))
