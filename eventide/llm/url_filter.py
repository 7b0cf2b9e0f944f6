"""URL filtering by site rules and a weighted vocabulary.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over a
URL. A term counts where no letter or digit touches it. One strict term rejects
a page; soft terms reject it when several distinct ones occur. Site rules, which
fit a host with its subdomains and a path prefix, come first.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import fresh

#: Terms that reject a page on their own, and terms that do so together.
STRICT = ("adult", "casino", "escort", "hentai", "porn", "sex", "viagra", "xxx")
SOFT = ("ads", "bet", "bets", "bonus", "cheap", "click", "farm", "free", "jackpot", "loan", "loans", "pills", "poker",
        "replica", "spam", "slots", "track", "win")
SOFT_HITS = 2

#: Host, path prefix and verdict. The longest rule that fits a page decides.
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host's ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, kind in ((soft, "soft"), (strict, "strict")):
        for term in terms:
            found.add_word(term.lower(), (term.lower(), kind))
    found.make_automaton()
    return found


def vocabulary_hits(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """How many distinct strict and soft terms stand free in a URL."""
    url, seen = url.lower(), set()
    for last, (term, kind) in _automaton(strict, soft).iter(url):
        first = last - len(term) + 1
        if not (first and url[first - 1].isalnum()) and not url[last + 1:last + 2].isalnum():
            seen.add((kind, term))
    return sum(kind == "strict" for kind, _ in seen), sum(kind == "soft" for kind, _ in seen)


def judge_urls(pages: DataFrame, url: str = "url", strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT,
               soft_hits: int = SOFT_HITS, rules: tuple[tuple[str, str, str], ...] = SITE_RULES) -> DataFrame:
    """Every page with ``host``, ``path``, ``rule``, the numbers of strict and soft terms, and ``verdict``.

    ``rule`` is the longest site rule that fits, null if none does. A null URL, or
    one without ``://``, has an empty host and path and fits no rule; its
    vocabulary still counts, and a null is allowed. Rows are independent. Columns
    of the results' names are replaced, others pass through.
    """
    @F.arrow_udf("struct<strict: int, soft: int>")
    def hits(urls: pa.Array) -> pa.Array:
        found = [vocabulary_hits(value.as_py() or "", strict, soft) for value in urls]
        return pa.StructArray.from_arrays(
            [pa.array([f[i] for f in found], pa.int32()) for i in range(2)], ["strict", "soft"])

    parts = fresh(pages, "url_parts")
    judged = pages.select("*", F.struct(
        host(F.col(url)).alias("host"), path(F.col(url)).alias("path"),
        hits.asNondeterministic()(F.col(url)).alias("hits")).alias(parts)).withColumns({
            "host": F.col(parts).host, "path": F.col(parts).path,
            "strict_terms": F.col(parts).hits.strict, "soft_terms": F.col(parts).hits.soft})
    fits = F.lit(None).cast("struct<rule: string, verdict: string>")
    for site, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = F.when(F.endswith(F.concat(F.lit("."), F.col("host")), F.lit(f".{site}"))
                      & F.startswith(F.col("path"), F.lit(prefix)),
                      F.struct(F.lit(site + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    spam = (F.col("strict_terms") > 0) | (F.col("soft_terms") >= soft_hits)
    return judged.withColumn(parts, fits).withColumns({
        "rule": F.col(parts).rule,
        "verdict": F.coalesce(F.col(parts).verdict, F.when(spam, "block").otherwise("allow")),
    }).drop(parts)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms")
