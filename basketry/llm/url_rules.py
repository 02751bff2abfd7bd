"""URL filtering against host and path rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import ascii_lower


def split_url(url) -> tuple:
    """Host (A-Z lower-cased) and path of a URL column; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of the longest fitting rule.

    A rule (``rule_host``, ``rule_path``, ``rule_verdict``) fits its host and
    every subdomain when the path starts with the rule's path.  The longest
    rule wins, then the one with the longer host; the same rule given with
    two verdicts blocks.  Without a fitting rule ``rule`` is null and the
    verdict is ``default``.  A null URL, or one without ``://``, has an
    empty host and path.  Repeated pages are all kept; columns of ``pages``
    named like the four results are replaced.

    Every distinct (host, path) is expanded into the host suffixes and path
    prefixes that have the length of some rule.  The expressions meet the
    rules on the first 32 bits of their SHA-256 digest, and the full digest
    confirms a hit.
    """
    host, path = split_url(F.col(f"`{url_col}`"))
    results = ["host", "path", "rule", "verdict"]
    pages = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")

    digest = lambda h, p: F.sha2(F.concat(h, F.lit("\n"), p), 256)
    rules = rules.filter("rule_host is not null and rule_path is not null").select(
        digest(F.col("rule_host"), F.col("rule_path")).alias("rule_digest"), "rule_host", "rule_path", "rule_verdict"
    ).withColumn("rule_prefix", F.substring("rule_digest", 1, 8))
    lengths = rules.agg(
        F.sort_array(F.collect_set(F.length("rule_host"))), F.sort_array(F.collect_set(F.length("rule_path")))
    ).first()
    hosts, paths = (F.array(*map(F.lit, x)).cast("array<int>") for x in lengths)

    distinct = pages.select("host", "path").distinct()
    suffixes = F.transform(
        F.filter(hosts, lambda n: (n == F.length("host"))
                 | ((n < F.length("host")) & (F.substring(F.col("host"), F.length("host") - n, F.lit(1)) == "."))),
        lambda n: F.right(F.col("host"), n),
    )
    prefixes = F.transform(F.filter(paths, lambda n: n <= F.length("path")), lambda n: F.left(F.col("path"), n))
    expressions = (
        distinct.withColumn("suffix", F.explode(suffixes))
        .withColumn("digest", F.explode(F.transform(prefixes, lambda p: digest(F.col("suffix"), p))))
        .select("host", "path", "digest", F.substring("digest", 1, 8).alias("prefix"))
    )
    hits = expressions.join(rules, F.col("prefix") == F.col("rule_prefix")).filter("digest = rule_digest")
    size = F.length("rule_host") + F.length("rule_path")
    best = hits.groupBy("host", "path").agg(
        F.max(F.struct(size.alias("size"), F.length("rule_host").alias("host_size"), "rule_verdict",
                       F.concat("rule_host", "rule_path").alias("rule"))).alias("best")
    )
    return (
        pages.join(best, ["host", "path"], "left")
        .withColumn("rule", F.col("best.rule"))
        .withColumn("verdict", F.coalesce("best.rule_verdict", F.lit(default)))
        .select(*[F.col(f"`{c}`") for c in pages.columns if c not in results], *results)
    )
