"""Allow or block pages by their URL: by rules on host and path, and by a list of any size. Built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.bloom import MAX_FILTER_BYTES, BlockedBloomFilter
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that only tell where a visitor came from.
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_\w+|gclid|fbclid|msclkid)(?:=|$)"
# The escapes of letters, digits and "-._~", which mean the same as those characters.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(?:[46][1-9a-f]|[57][0-9a]|3[0-9]|2[de]|5f|7e)"


class Rule(NamedTuple):
    """Fits the lower-case ``host`` and all its subdomains, if the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """A verdict for every page (``page_id``, ``url``), given the ``listed`` pages to block (``url``) and some rules.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``canonical_url``, ``rule``, ``listed`` and ``verdict``. The
    longest rule that fits decides, the earlier of two equally long ones. Without one, a page is blocked if its
    canonical URL is that of a listed page.

    A broadcast Bloom filter of at most ``max_filter_bytes`` clears most pages where they are read. Only its possible
    hits are shuffled, each URL once, to a hash join with the list that removes the false ones.

    A URL that is null or has no ``://`` has an empty host and path, and so fits no rule. Null and blank URLs are
    never listed. Repeated pages are each judged, and repeats in the list change nothing. URLs of any length count
    whole. Other columns are ignored. An empty list blocks nothing, and no pages give an empty result.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError(f"a rule needs a host, and the verdict {ALLOW} or {BLOCK}")
    url = F.col("url").cast("string")
    canonical = canonical_url(url).alias("canonical_url")
    known = materialize(listed.select(canonical)).filter("canonical_url IS NOT NULL")
    parsed = pages.select(
        "page_id",
        url,
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical,
    )
    bloom = BlockedBloomFilter.of(known, max_bytes=max_filter_bytes)
    probed = materialize(bloom.probe(parsed, "canonical_url", "maybe"))

    possible = probed.filter("maybe")
    candidates = possible.select("canonical_url").distinct().hint("shuffle_hash")
    confirmed = (
        known.distinct()
        .join(candidates, "canonical_url")
        .withColumn("listed", F.lit(True))
    )
    checked = lookup_join(
        possible, materialize(confirmed), ["canonical_url"], "left", spread_by="page_id"
    )
    every = (
        probed.filter("NOT maybe")
        .unionByName(checked, allowMissingColumns=True)
        .fillna({"listed": False})
    )

    ruled = every.withColumn(
        "fit", _match_longest_rule(F.col("host"), F.col("path"), rules)
    )
    verdict = F.coalesce("fit.verdict", F.when(F.col("listed"), BLOCK).otherwise(ALLOW))
    return ruled.select(*parsed.columns, "fit.rule", "listed", verdict.alias("verdict"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a ``/``, ``?`` or ``#``, with A to Z lower-cased; else empty."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to a ``?`` or ``#``; else empty."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """One spelling for all addresses of a page, or null if there is no host. The scheme may be left out.

    Scheme, credentials, ``www.``, default ports, fragment, tracking parameters, needless escapes, dot segments and
    repeated or final slashes are removed, and the other parameters are sorted.
    """
    whole = F.regexp_replace(
        F.btrim(url, F.lit(" \t\r\n")), r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?", "://"
    )
    host = F.regexp_replace(
        url_host(whole), r"(?s)^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z", ""
    )
    steps = F.array_remove(
        F.array_remove(F.split(_normalize_percent_encoding(url_path(whole)), "/"), ""),
        ".",
    )
    path = F.when(
        F.array_contains(steps, ".."), _resolve_parent_segments(steps)
    ).otherwise(steps)
    pairs = F.filter(
        F.split(_normalize_percent_encoding(_extract_url_part(whole, 3)), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(pairs), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat_ws("/", host, path), query))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode the needless escapes, and write the others in upper case."""

    def plain(piece: Column) -> Column:
        rest = F.substr(piece, F.lit(4))
        decoded = F.concat(F.unhex(F.substring(piece, 2, 2)).cast("string"), rest)
        upper = F.when(
            piece.rlike(r"^%\p{XDigit}{2}"),
            F.concat(F.upper(F.substring(piece, 1, 3)), rest),
        )
        return F.coalesce(
            F.when(piece.rlike(_UNRESERVED_ESCAPE_PATTERN), decoded), upper, piece
        )

    return F.when(
        text.contains("%"), F.array_join(F.transform(F.split(text, "(?=%)"), plain), "")
    ).otherwise(text)


def _resolve_parent_segments(steps: Column) -> Column:
    def walk(path: Column, step: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        return F.when(step == "..", parent).otherwise(F.array_append(path, step))

    return F.aggregate(steps, F.array().cast("array<string>"), walk)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    def if_fitting(rule: Rule) -> Column:
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        return F.when(
            fits,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(if_fitting, longest_first),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
