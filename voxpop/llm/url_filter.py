"""Allow or block pages by URL rules and a list of unwanted URLs, in DataFrame functions only.

Rules name a domain and a path prefix and hold for the domain and everything
below it; the longest fitting rule decides.  Any other page is blocked if its
canonical URL is listed.  A blocked Bloom filter of the list (each URL sets a
few bits inside one block of 512) clears most pages without a join; the rest
meet the list in an exact join, which removes the filter's false positives.
The filter is bounded in size, so it is safe to send everywhere however long
the list; a list beyond its design size only sends more pages to the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of 64 bits in a filter block, and bits set for each URL.
BLOCK_WORDS, BITS = 8, 4
#: Filter blocks for each listed URL, and at most (64 bytes each: 4 MB).
BLOCKS_PER_URL, MAX_BLOCKS = 1 / 32, 1 << 16


class Rule(NamedTuple):
    """A verdict (``allow`` or ``block``) for a domain, its subdomains and a path prefix."""

    verdict: str
    domain: str
    path: str


#: The rules that the stored pages are judged by.
PAGE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column | str) -> Column:
    """What follows the first ``://`` up to the path, with A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The URL's path, up to its query or fragment; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host, path and query without scheme, ``www.``, default port, fragment, campaign parameters and last slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_")), "&")
    site = F.regexp_replace(F.regexp_replace(host_of(url), r"^www\.", ""), r":(80|443)$", "")
    return F.concat(site, F.regexp_replace(path_of(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of the longest fitting rule's text and verdict, or null."""
    decided = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.domain + r.path)):
        fits = ((host == rule.domain) | host.endswith("." + rule.domain)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.domain + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        decided = F.when(fits, named).otherwise(decided)
    return decided


def filter_bits(url: Column, blocks: int) -> list[tuple[Column, Column]]:
    """(word number, bit number) of each bit that a URL sets, all inside one block."""
    block = F.pmod(F.xxhash64(url), F.lit(blocks)) * BLOCK_WORDS
    inside = F.xxhash64(url, F.lit("bit"))
    return [(block + F.shiftrightunsigned(inside, 9 * i).bitwiseAND(BLOCK_WORDS - 1),
             F.shiftrightunsigned(inside, 9 * i + 3).bitwiseAND(63).cast("int")) for i in range(BITS)]


def bloom_filter(urls: DataFrame, blocks: int) -> DataFrame:
    """One row: the filter's words in order, as ``words array<bigint>``, from a column ``listed``."""
    spark = urls.sparkSession
    bits = F.array(*(F.struct(word.alias("word"), bit.alias("bit")) for word, bit in filter_bits(F.col("listed"), blocks)))
    filled = urls.select(F.explode(bits).alias("b")).groupBy("b.word").agg(F.bit_or(F.expr("shiftleft(1L, b.bit)")).alias("bits"))
    every = spark.range(blocks * BLOCK_WORDS).join(filled, F.col("id") == F.col("word"), "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits"))))
    return every.agg(F.transform(ordered, lambda w: w["bits"]).alias("words"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule], *, id_col: str = "page_id",
               url_col: str = "url", listed_col: str = "url") -> DataFrame:
    """Verdict for every page.

    Returns (id_col, host, path, rule, verdict).  ``rule`` is the text of the
    rule that decided, like ``net/``, or null where the list did.  A null URL, or
    one without ``://``, has an empty host and path and is allowed; such
    entries of the list, and repeated ones, do not count.
    """
    unwanted = (listed.where(host_of(F.col(listed_col)) != "")
                .select(canonical_url(F.col(listed_col)).alias("listed")).distinct())
    blocks = min(MAX_BLOCKS, max(1, round(unwanted.count() * BLOCKS_PER_URL)))
    words = bloom_filter(unwanted, blocks).scalar()
    url = F.col(url_col)
    judged = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"),
                          canonical_url(url).alias("canonical"))
    judged = judged.withColumn("decided", fitting_rule(F.col("host"), F.col("path"), rules))
    set_bits = [F.getbit(F.element_at(words, (word + 1).cast("int")), bit) == 1 for word, bit in filter_bits(F.col("canonical"), blocks)]
    possible = F.col("decided").isNull() & (F.col("host") != "")
    for is_set in set_bits:
        possible = possible & is_set
    judged = judged.withColumn("possible", F.coalesce(possible, F.lit(False)))
    cleared = judged.where("not possible").withColumn("listed", F.lit(None).cast("string"))
    checked = judged.where("possible").join(unwanted, F.col("canonical") == F.col("listed"), "left")
    verdict = F.coalesce("decided.verdict", F.when(F.col("listed").isNotNull(), "block").otherwise("allow"))
    return cleared.unionByName(checked).select(
        F.col("id").alias(id_col), "host", "path", F.col("decided.rule").alias("rule"), verdict.alias("verdict"))


def judged_pages(spark: SparkSession, root: str, listed: DataFrame) -> DataFrame:
    """Verdict for every stored page by the standing rules and a list of unwanted URLs."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), listed, PAGE_RULES)
