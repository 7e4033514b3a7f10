"""Judge URLs by many pattern rules without trying every rule on every URL.

A rule is a pattern over host and path: '*' stands for any characters, '^'
for a separator or the end, and '||' at the start for the beginning of the
host or of one of its parent domains. Each rule is filed under the one of its
literal words that is rarest among the URLs. A URL looks up its own words and
is matched by regular expression only with the rules filed under them. Rules
without a usable word are filed under the empty word, which every URL has.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.common import store

TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """site rules come before others; among rules of a kind the longest pattern wins."""

    pattern: str
    verdict: str
    site: bool = False

    def regex(self) -> str:
        body, start = self.pattern, "^.*?"
        if body.startswith("||"):
            body, start = body[2:], r"^(?:[^/]*\.)?"
        parts = {"*": ".*", "^": "(?:[^a-zA-Z0-9]|$)"}
        return start + "".join(parts.get(c) or re.escape(c) for c in body)

    def words(self) -> list[str]:
        """Literal words that stand whole in every URL the rule matches."""
        text = self.pattern.lower()
        edged = ("/" + text[2:]) if text.startswith("||") else text
        return sorted({m[0] for m in re.finditer(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", edged)})


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains and every path that starts with path."""
    return Rule(f"||{host}{path}", verdict, site=True)


# Patterns of hosts and paths that carry advertising, link farms or account pages instead of text.
UNWANTED = tuple(
    Rule(p, "block")
    for p in (
        "spam", "casino", "pills", "viagra", "poker", "porn", "xxx", "payday", "escort", "link-farm",
        "/login^", "/signin^", "/signup^", "/cart^", "/checkout^", "/wp-admin/", "/cgi-bin/", "||ads.", "||adserver.", "||tracker.",
    )
)


def host_of(url: Column) -> Column:
    """Between the first :// and the next /, ?, # or the end, with A-Z in lower case; without :// empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, the pattern of the site rule that won (else NULL) and the verdict.

    Each distinct host and path is judged once. Rows without a URL, or with
    one that has no ://, have an empty host and path and get the default.
    """
    spark = pages.sparkSession
    parts = store(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")), "url-parts")
    urls = parts.select("host", "path").distinct()
    tokens = F.array_distinct(
        F.concat(F.array(F.lit("")), F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(TOKEN), F.lit(0)))
    )
    worded = urls.select("host", "path", F.explode(tokens).alias("word"))

    listed = [(r.pattern, r.regex(), r.verdict, r.site, len(r.pattern), r.words() or [""]) for r in rules]
    table = spark.createDataFrame(listed, "pattern string, regex string, rules_verdict string, site boolean, length int, words array<string>")
    filed = table.withColumn("word", F.explode("words")).drop("words")
    frequency = worded.join(filed.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    rarest = F.min_by(F.struct("word", "regex", "rules_verdict", "site", "length"), F.struct(F.coalesce("count", F.lit(0)), "word"))
    index = store(filed.join(frequency, "word", "left").groupBy("pattern").agg(rarest.alias("r")).select("pattern", "r.*"), "url-rules")

    best = (
        worded.join(index, "word")
        .filter(F.rlike(F.concat("host", "path"), F.col("regex")))
        .groupBy("host", "path")
        .agg(F.max(F.struct("site", "length", "pattern", "rules_verdict")).alias("best"))
    )
    return parts.join(best, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.when(F.col("best.site"), F.ltrim("best.pattern", F.lit("|"))).alias("rule"),
        F.coalesce("best.rules_verdict", F.lit(otherwise)).alias("verdict"),
    )
