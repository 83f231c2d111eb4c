"""Judging web pages by their address: rules first, then a list of blocked URLs.

The list is held twice.  A blocked Bloom filter (64-bit words, six bits of one
word per address) is small enough to send to every task and passes almost
only listed addresses; those are joined with the exact list, which removes the
few false positives.  All of it is Spark's own expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.operators.lookup import join_reference

BITS_PER_URL = 16
BITS_SET = 6
# Words of the filter that are sent to every task, at most (16 bytes each).
BROADCAST_WORDS = 2_000_000

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One form for the ways to write a page's address: no scheme, no ``www.``
    or ``m.``, no query, fragment or closing slash.  Null without a host."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), "/+$", "")))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``.

    A rule is a verdict and ``host/path``; it fits the host and its subdomains
    where the page's path starts with the rule's.  Of equal ones the first counts.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        own_host, _, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith("/" + own_path)
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found, F.lit(None).cast("struct<verdict:string,rule:string>"))


def _word(url: str, words: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(words))


def _bits(url: str) -> Column:
    h = F.xxhash64(url, F.lit(1))
    bits = [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(h, 6 * k).bitwiseAND(63).cast("int")) for k in range(BITS_SET)]
    out = bits[0]
    for b in bits[1:]:
        out = out.bitwiseOR(b)
    return out


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", listed_col: str = "url") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    The longest fitting rule decides; without one, a page is blocked if its
    canonical URL is that of a listed one.  Null addresses and those without
    ``://`` have an empty host and path, fit no rule and are allowed.
    """
    exact = listed.select(canonical_url(F.col(listed_col)).alias("address")).where("address is not null").distinct()
    words = max(1, -(-exact.count() * BITS_PER_URL // 64))
    filter_words = exact.groupBy(_word("address", words).alias("word")).agg(F.bit_or(_bits("address")).alias("held"))
    url = F.col(url_col)
    judged = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("address"))
    judged = judged.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("word", F.when(F.col("found").isNull(), _word("address", words)))
    marked = join_reference(judged, filter_words, "word", limit=BROADCAST_WORDS)
    possible = F.coalesce(F.col("held").bitwiseAND(_bits("address")) == _bits("address"), F.lit(False))
    ruled = marked.where(~possible).select("id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit("allow")).alias("verdict"))
    hits = marked.where(possible).join(exact.withColumn("listed", F.lit("block")), "address", "left")
    return ruled.unionByName(hits.select("id", "host", "path", "found.rule", F.coalesce("listed", F.lit("allow")).alias("verdict")))
