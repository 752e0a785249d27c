"""Allow and block rules for URLs, found through their rarest word."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and paths that start with ``path``; ``*`` in a path fits anything."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def pattern(self) -> str:
        """The regular expression over host and path."""
        literal = lambda text: re.sub(r"([^A-Za-z0-9_/\u0080-\U0010ffff-])", r"\\\1", text)
        return rf"^(?:[^/]*\.)?{literal(self.host)}" + "(?s:.*)".join(map(literal, self.path.split("*")))

    def words(self) -> list[str]:
        """Words that every URL of this rule holds whole: host labels, and path words with an end on both sides."""
        inner = [w for part in self.path.split("*") for w in re.split("[./]", part)[1:-1]]
        return sorted({w for w in [*self.host.split("."), *inner] if w})


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (the longest that fits, else null) and ``verdict``.

    Each rule is filed under the one of its words that the fewest distinct
    addresses hold. An address looks up its own words, and only the rules found
    that way run their regular expressions. Distinct addresses are judged once
    and joined back, so a host with a third of all pages costs no more than
    another. Of rules of equal length the first in alphabetical order wins. A
    null URL, or one without ``://``, has an empty host and path and fits no
    rule. Columns of ``pages`` with one of the four names are replaced.
    """
    spark = pages.sparkSession
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(*kept, host_of(F.col(f"`{url}`")).alias("host"), path_of(F.col(f"`{url}`")).alias("path"))
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.concat("host", "path"), "[./]")))
    addresses = parsed.select("host", "path").distinct()
    found = addresses.select("host", "path", F.explode(words).alias("word"))

    table = spark.createDataFrame(
        [(r.name, r.verdict, r.pattern(), word) for r in rules for word in r.words() or [""]],
        "rule string, verdict string, pattern string, word string",
    )
    held = found.join(table.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)), "word")).alias("best")
    index = table.join(held, "word", "left").groupBy("rule", "verdict", "pattern").agg(rarest).withColumn("word", F.col("best.word")).drop("best")

    fits = found.join(index, "word").where(F.expr("concat(host, path) rlike pattern"))
    best = fits.groupBy("host", "path").agg(F.min(F.struct((-F.length("rule")).alias("order"), "rule", "verdict")).alias("best"))
    # The columns of the best rule take names that pages cannot keep.
    chosen = best.select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    return parsed.join(chosen, ["host", "path"], "left").select(*kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
