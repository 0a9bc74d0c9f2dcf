"""Allow or block web addresses by host rules and a large list of blocked addresses.

A blocked Bloom filter of the listed addresses, one 64-bit word per block, lets
most unlisted addresses pass without a join. The few possible hits are joined
with the list itself, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechprep.llm.bloom import bloom_test

TRACKING = r"(?:^|&)(?:utm_[^=&]*|ref|fbclid|gclid)(?:=[^&]*)?"

#: Verdict, host and path: a rule fits its host and all subdomains below its path.
HOST_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host, path and the query without tracking parameters; scheme, fragment, a
    ``www.`` and a closing slash do not count."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), "^&", "")
    site = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""),
                    F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(F.length(kept) > 0, F.concat(site, F.lit("?"), kept)).otherwise(site)


def host_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as struct<rule, verdict>, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, site, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(site + start).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, listed: DataFrame,
               rules: Sequence[tuple[str, str, str]] = HOST_RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and whether its url is listed.

    The longest fitting rule decides; without one, a page is blocked if ``listed``
    (column url) holds its canonical url. A null or malformed url has an empty host
    and path and is allowed. Null and malformed urls in the list are ignored.
    """
    bad = (listed.select(canonical_url(F.col("url")).alias("key"))
           .filter(F.length("key") > 0).distinct())
    seen = bloom_test(bad, "key")(F.col("key"))
    judged = pages.select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        canonical_url(F.col("url")).alias("key"))
    judged = judged.withColumn("fit", host_rule(F.col("host"), F.col("path"), rules))
    found = judged.filter(seen).join(bad.withColumn("listed", F.lit(True)), "key", "left")
    passed = judged.filter(~seen).withColumn("listed", F.lit(False))
    return found.unionByName(passed).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("listed"), "block"), F.lit("allow")).alias("verdict"),
        F.coalesce("listed", F.lit(False)).alias("listed"))
