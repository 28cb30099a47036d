"""Allow and block decisions for page URLs from large lists, behind a blocked Bloom filter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.llm.storage import stored
from stageflow.operators.joins import broadcast_if_small

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A block has this many 64-bit words; a key sets one bit in each.
_WORDS = 4
_KEYS_A_BLOCK = 16


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased.
    Empty for NULL and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end; empty where the host is not found."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column) -> list[Column]:
    """For each word of a block, the one bit that a key sets."""
    h = F.xxhash64(key, F.lit(1))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(h, 8 * i), F.lit(64)).cast("int"))
            for i in range(_WORDS)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _filter(entries: DataFrame, blocks: int) -> DataFrame:
    """One row per used block: its number and words, as the union of its keys' bits."""
    keyed = entries.select(_block(F.col("key"), blocks).alias("block"), *[b.alias(f"b{i}") for i, b in enumerate(_bits(F.col("key")))])
    return keyed.groupBy("block").agg(*[F.bit_or(f"b{i}").alias(f"w{i}") for i in range(_WORDS)])


def _lengths(values: DataFrame, length: Column) -> list[int]:
    """The distinct small integers that ``length`` takes; as many as the longest URL has
    characters at most."""
    return sorted(r[0] for r in values.select(length.alias("n")).distinct().collect())


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """Decide for each row of ``pages`` whether its ``url`` is allowed.

    ``rules`` (``host``, ``path``, ``verdict``) fit a host with all its subdomains where the
    URL's path starts with the rule's; the longest fitting rule wins. ``listed`` (``url``)
    holds URLs to block where no rule fits; two URLs are the same when host and path are.
    URLs on neither list are allowed.

    Every entry of both lists has a key, and a URL has a few keys that entries could have.
    A blocked Bloom filter over the entries' keys passes the URL keys that may be listed,
    and a hash join with the entries removes the false hits. The filter is broadcast when
    its measured size allows, else joined by block number. Each distinct URL is judged once.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (host and
    path on end, else NULL) and ``verdict``. A NULL URL or one without ``://`` has an empty
    host and path and is allowed. Repeated entries count once; of two rules for the same
    host and path ``block`` wins. Empty lists allow everything."""
    rules = rules.where("host is not null and path is not null").select(
        F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
    rule_keys = rules.groupBy(F.concat(F.lit("rule "), "host", "path").alias("key"), F.concat("host", "path").alias("rule")).agg(
        F.max("verdict").alias("verdict"), F.max(F.length("host")).alias("host_length"))
    url_keys = listed.where("url is not null").select(
        F.concat(F.lit("url "), url_host(F.col("url")), url_path(F.col("url"))).alias("key")).distinct()
    entries = stored(rule_keys.unionByName(url_keys.withColumns(
        {"rule": F.lit(None).cast("string"), "verdict": F.lit("block"), "host_length": F.lit(-1)})), "url-entries")
    blocks = max(1, entries.count() // _KEYS_A_BLOCK)
    labels = _lengths(rules, F.size(F.split("host", r"\.")))
    cuts = _lengths(rules, F.length("path"))

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parts = F.split("host", r"\.")
    ends = [F.when(F.size(parts) >= n, F.substring_index("host", ".", -n)) for n in labels]
    starts = [F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in cuts]
    keys = [F.concat(F.lit("rule "), e, s) for e in ends for s in starts] + [F.concat(F.lit("url "), "host", "path")]
    asked = urls.where("host <> ''").select("host", "path").distinct().select(
        "host", "path", F.explode(F.array_compact(F.array(*keys))).alias("key")).withColumn("block", _block(F.col("key"), blocks))
    maybe = asked.join(broadcast_if_small(_filter(entries, blocks), 8 * (_WORDS + 1)), "block").where(
        reduce(Column.__and__, [F.col(f"w{i}").bitwiseAND(b) != 0 for i, b in enumerate(_bits(F.col("key")))]))
    hits = maybe.select("host", "path", "key").join(entries, "key")
    rank = F.struct(F.length("rule").alias("a"), F.col("host_length").alias("b"), "rule", "verdict")
    best = hits.groupBy("host", "path").agg(F.max(rank).alias("best"))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
