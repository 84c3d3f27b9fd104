"""URL filtering by explicit rules and by rules mined from the URLs they block.

Explicit rules name a host (with its subdomains) and the beginning of a path; the longest
that fits decides. What they block is a label for the rest: frequent-pattern mining finds the
combinations of URL tokens that are nearly always blocked, and a URL without an explicit rule
is blocked if it holds such a combination. Mined rules are matched through an inverted index
on each rule's rarest token. All of it is Spark's own DataFrame and ML operations.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

_BLOCKED = "(blocked)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def explicit_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of the (verdict, host/path) rules that fits, as a struct, or null."""
    out = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        out = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(out)
    return out


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct words of a host, and those of a path with a leading slash; tokens with
    digits name single pages and are left out."""
    words = F.concat(F.split(host, r"\."), F.transform(F.split(path, r"[/._-]"), lambda w: F.concat(F.lit("/"), w)))
    return F.array_distinct(F.filter(words, lambda w: (F.length(w) > 1) & ~w.rlike("[0-9]")))


def mine_rules(urls: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Minimal token combinations (``items``) that are blocked with ``min_confidence``.

    ``urls`` has ``tokens`` and a boolean ``blocked``. A combination is dropped if part of it
    is a rule already.
    """
    baskets = urls.select(F.when(F.col("blocked"), F.array_append("tokens", F.lit(_BLOCKED))).otherwise(
        F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(_BLOCKED))).select(
        F.array_sort("antecedent").alias("items"))
    shorter = rules.select(F.col("items").alias("part"), F.element_at("items", 1).alias("token"))
    covered = rules.select("items", F.explode("items").alias("token")).join(shorter, "token").where(
        (F.size("part") < F.size("items")) & (F.size(F.array_except("part", "items")) == 0)).select("items").distinct()
    return rules.join(covered, "items", "left_anti")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The ``host`` and ``path`` of each row of distinct urls that holds all items of a rule."""
    rarity = urls.select(F.explode("tokens").alias("token")).groupBy("token").count()
    index = rules.select("items", F.explode("items").alias("token")).join(rarity, "token").groupBy("items").agg(
        F.min_by("token", F.struct("count", "token")).alias("token"))
    return urls.select("host", "path", "tokens", F.explode("tokens").alias("token")).join(index, "token").where(
        F.size(F.array_except("items", "tokens")) == 0).select("host", "path").distinct()


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], min_support: float = 0.001,
               min_confidence: float = 0.9, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are (verdict, ``host/path``) pairs. ``rule`` is null where the mined rules
    decide. Null URLs and those without a host have no tokens and are allowed; repeated rows
    are kept. Supports are shares of all distinct URLs, so one URL repeated many times has no
    more weight than another.
    """
    host, path = host_and_path(F.col(url_col).cast("string"))
    split = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    stated = split.withColumn("stated", explicit_rule(F.col("host"), F.col("path"), rules))
    distinct = split.select("host", "path").distinct().select(
        "host", "path", url_tokens(F.col("host"), F.col("path")).alias("tokens"),
        explicit_rule(F.col("host"), F.col("path"), rules).alias("stated"))
    mined = mine_rules(distinct.select("tokens", F.coalesce(F.col("stated.verdict") == "block", F.lit(False)).alias("blocked")),
                       min_support, min_confidence)
    blocked = match_rules(distinct.where(F.col("stated").isNull()), mined).withColumn("mined", F.lit("block"))
    return stated.join(blocked, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("stated.rule").alias("rule"),
        F.coalesce("stated.verdict", "mined", F.lit("allow")).alias("verdict"))
