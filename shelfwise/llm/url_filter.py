"""Judging URLs by many pattern rules, of which few run on any one URL.

Each rule is stored under the one literal token of its pattern that is rarest in
the URLs at hand. A URL's tokens fetch the rules stored under them, and only
those run their regular expressions. Rules without a literal token run on all.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host + path; ``tokens`` stand whole in whatever it matches.
    Of the rules that match, one of the highest ``rank`` decides."""
    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def prefix_rule(rule: str, verdict: str) -> UrlRule:
    """A rule such as ``example.org/es/``: the host and its subdomains, and paths that start so.
    Longer rules outrank shorter ones and every ``word_rule``."""
    host, _, path = rule.partition("/")
    # A letter or digit at the end may go on in the URL, so the last token need not stand whole.
    whole = re.sub(r"[A-Za-z0-9]+$", "", f"{host}/{path}")
    tokens = tuple(t for t in re.split(r"[^A-Za-z0-9]+", whole) if TOKEN.fullmatch(t))
    return UrlRule(rule, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape('/' + path)}", tokens, len(rule))


def word_rule(words: str, verdict: str) -> UrlRule:
    """A rule such as ``cheap-pills``: these words, joined so, as a part of the host's name."""
    return UrlRule(words, verdict, rf"^(?:[^/]*[.-])?{re.escape(words)}[.-][^/]*/?", tuple(TOKEN.findall(words)), 0)


#: Words in host names of sites that sell or lure rather than inform.
SPAM_WORDS = ("casino", "poker", "betting", "jackpot", "pills", "viagra", "pharmacy-online", "spam", "xxx", "porn",
              "free-money", "payday-loans", "replica-watches", "click-here")

RULES = (
    prefix_rule("org/", "allow"), prefix_rule("example.org/es/", "block"), prefix_rule("example.org/en/1", "block"),
    prefix_rule("com/fr/", "allow"), prefix_rule("com/de/", "block"),
    *(word_rule(words, "block") for words in SPAM_WORDS),
)


def url_host(url: str) -> Column:
    """The host after the first ``://``, with A-Z in lower case; '' for null or without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; '' for null or without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def token_counts(urls: DataFrame, tokens: set[str]) -> dict[str, int]:
    """In how many of ``urls(host, path)`` each of the rules' tokens occurs."""
    words = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit("([a-z0-9]+)")))
    rows = (urls.select(F.explode(words).alias("token")).filter(F.col("token").isin(sorted(tokens)))
            .groupBy("token").count().collect())  # one row for each token at most
    return {r["token"]: r["count"] for r in rows}


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[UrlRule, ...] = RULES,
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the deciding rule's name, or null) and ``verdict`` (its
    own, or ``default``) to ``pages``; columns of these names are replaced. Of equal rank, the
    first rule given decides. Null URLs and those without ``://`` have an empty host and path."""
    parts = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    literal = {t for rule in rules for t in rule.tokens}
    seen = token_counts(parts.select("host", "path"), literal) if literal else {}
    index: dict[str, list[int]] = {}
    for i, rule in enumerate(rules):
        key = min(rule.tokens, key=lambda t: (seen.get(t, 0), t), default="")
        index.setdefault(key, []).append(i)

    @F.arrow_udf("rule string, verdict string")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        patterns = [re.compile(rule.pattern) for rule in rules]
        out = []
        for host, path in zip(hosts.to_pylist(), paths.to_pylist()):
            place = host + path
            tokens = {"", *TOKEN.findall(place), *re.split(r"[^A-Za-z0-9]+", place)}
            fit = [i for t in tokens for i in index.get(t, ()) if patterns[i].search(place)]
            best = min(fit, key=lambda i: (-rules[i].rank, i), default=None)
            out.append({"rule": None, "verdict": default} if best is None else
                       {"rule": rules[best].name, "verdict": rules[best].verdict})
        return pa.array(out, pa.struct({"rule": pa.string(), "verdict": pa.string()}))

    judged = parts.withColumn("__judged", judge.asNondeterministic()("host", "path"))
    return judged.withColumns({"rule": F.col("__judged.rule"), "verdict": F.col("__judged.verdict")}).drop("__judged")
