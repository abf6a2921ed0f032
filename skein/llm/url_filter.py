"""Judging URLs by path rules and by a list of blocked URLs.

A rule (host, path, verdict) fits its host and all subdomains, for URLs whose
path begins with the rule's.  Of several rules the longest wins, and rules win over
the list.  Rules are few and are compared directly.  A URL is on the list if its
canonical form is: the host without a leading ``www.`` or ``m.``, and the path without
a trailing ``/`` or ``.html``, query and fragment.

The list may be long.  A blocked Bloom filter holds its URLs and goes to every
task, where it passes possible hits only; an exact join removes false ones.  All
other URLs, nearly all of them, are never shuffled.  The filter is sized to the list, up to
``MOST_BLOCKS``; a still longer list lets more false hits through to the join.

Null URLs, and those without ``://``, have an empty host and path and are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.storage import checkpoint_root

#: Each block is four numbers of 64 bits, and a URL sets one bit in each.
URLS_PER_BLOCK, MOST_BLOCKS = 16, 1 << 20
#: Equal URLs are spread over so many tasks in the exact join.
SPREAD = 16
#: Columns that ``judge_urls`` adds; a page's own ones of these names give way.
_ADDED = ("host", "path", "rule", "verdict")
#: Parts of a page that aren't its text.
_NOT_TEXT = "(?is)" + "|".join(f"<{tag}.*?</{tag}>" for tag in ("script", "style", "nav", "footer")) + "|<!--.*?-->|<[^>]*>"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower()), path


def canonical_url(url: Column) -> Column:
    host, path = host_and_path(url)
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(?s)(/|\.html)\z", ""))


def _bits(url: Column, blocks: int) -> list[Column]:
    """The block of a URL, and the bit that it has in each number of the block."""
    hashed = F.xxhash64(url)
    one = F.lit(1).cast("long")
    places = (F.shiftrightunsigned(hashed, 20 + 6 * i).bitwiseAND(63).cast("int") for i in range(4))
    masks = (F.call_function("shiftleft", one, place).alias(f"__bit{i}") for i, place in enumerate(places))
    return [F.pmod(hashed, F.lit(blocks)).alias("__block"), *masks]


def bloom_filter(urls: DataFrame, blocks: int) -> DataFrame:
    """(__block, __set0 to __set3): at most ``blocks`` rows, whatever the number of ``urls`` (url)."""
    return (
        urls.select(*_bits(F.col("url"), blocks))
        .groupBy("__block")
        .agg(*(F.bit_or(f"__bit{i}").alias(f"__set{i}") for i in range(4)))
    )


def _deciding_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(length, rule, verdict) of the longest rule that fits, or null."""
    none = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    fitting = (
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(
                F.lit(len(name + start)).alias("length"), F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")
            ),
        )
        for name, start, verdict in rules
    )
    return F.array_max(F.array(none, *fitting))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], listed: DataFrame) -> DataFrame:
    """``pages`` (url) with ``host``, ``path``, ``rule`` and ``verdict``, allow or block.

    ``rules`` are (host, path, verdict) and ``listed`` has canonical URLs (url), which are
    blocked.  ``rule`` is the host and path of the rule that decided, or null.
    """
    checkpoint_root(pages.sparkSession)
    listed = listed.select("url").where("url IS NOT NULL").distinct().checkpoint()  # read three times
    blocks = min(MOST_BLOCKS, 1 << (listed.count() // URLS_PER_BLOCK).bit_length())
    host, path = host_and_path(F.col("url"))
    hit = F.forall(
        F.array(*(F.col(f"__bit{i}").bitwiseAND(F.col(f"__set{i}")) for i in range(4))), lambda bits: bits != 0
    )
    judged = (
        pages.select(
            *(name for name in pages.columns if name not in _ADDED),
            F.coalesce(host, F.lit("")).alias("host"),
            F.coalesce(path, F.lit("")).alias("path"),
            canonical_url(F.col("url")).alias("__url"),
        )
        .select("*", _deciding_rule(F.col("host"), F.col("path"), rules).alias("__best"), *_bits(F.col("__url"), blocks))
        .join(F.broadcast(bloom_filter(listed, blocks)), "__block", "left")
        .withColumn("__possible", F.coalesce(hit, F.lit(False)) & F.col("__best").isNull() & (F.col("host") != ""))
    )
    copies = listed.select(
        F.col("url").alias("__url"), F.lit(True).alias("__listed"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("__part")
    )
    possible = (
        judged.where("__possible")
        .withColumn("__part", F.spark_partition_id() % SPREAD)
        .join(copies, ["__url", "__part"], "left")
    )
    others = judged.where("NOT __possible").withColumn("__listed", F.lit(None).cast("boolean"))
    kept = [name for name in judged.columns if not name.startswith("__")]
    verdict = F.coalesce("__best.verdict", F.when(F.col("__listed"), "block"), F.lit("allow"))
    return possible.unionByName(others, allowMissingColumns=True).select(
        *kept, F.col("__best.rule").alias("rule"), verdict.alias("verdict")
    )


def urls_of_hosts(pages: DataFrame, words: tuple[str, ...]) -> DataFrame:
    """(url): the canonical URLs of pages whose host has one of ``words`` in its name."""
    host, _ = host_and_path(F.col("url"))
    named = host.rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)")
    return pages.where(named).select(canonical_url(F.col("url")).alias("url")).distinct()


def urls_of_thin_pages(pages: DataFrame, fewest: int) -> DataFrame:
    """(url): the canonical URLs of pages with under ``fewest`` words outside menus, footers and scripts."""
    words = F.regexp_count(F.regexp_replace("html", _NOT_TEXT, " "), F.lit(r"\S+"))
    return pages.where(F.coalesce(words, F.lit(0)) < fewest).select(canonical_url(F.col("url")).alias("url")).distinct()
