"""URL verdicts: listed rules first, then association rules mined from labelled URLs."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulmo.llm.tables import write_once

VERDICTS = ("allow", "block")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty without ``://`` or for null."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the listed rules (``host/path`` to verdict) that fits, else null.

    A rule fits its host and all subdomains when the path starts with its path.
    """
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct tokens of a URL: host labels from the right, folders, the last name and query keys.

    Runs of digits count as one token, so numbered pages look alike.
    """
    plain = lambda text: F.regexp_replace(text, r"[0-9]+", "0")
    labels = F.reverse(F.split(host, r"\."))
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda p: F.concat(F.lit("query "), F.regexp_extract(p, "^([^=]*)", 1)))
    return F.array_distinct(F.concat(
        F.transform(labels, lambda x, i: F.concat(F.lit("host"), i.cast("string"), F.lit(" "), plain(x))),
        F.transform(parts, lambda x, i: F.concat(F.lit("path"), i.cast("string"), F.lit(" "), plain(x))),
        F.filter(keys, lambda k: k != "query ")))


def mined_rules(labelled: DataFrame, tokens: str = "tokens", verdict: str = "verdict", support: float = 0.01,
                confidence: float = 0.8) -> DataFrame:
    """Association rules from token sets to a verdict, mined with FP-growth.

    Returns ``tokens``, ``verdict``, ``confidence`` and ``support``.  A rule is
    kept when it holds for at least ``support`` of the labelled rows, is right
    for at least ``confidence`` of those it covers, and no rule with fewer of
    the same tokens is as sure.
    """
    names = [f"verdict {v}" for v in VERDICTS]
    baskets = write_once(labelled.where(F.col(verdict).isin(*VERDICTS)).select(
        F.array_append(tokens, F.concat(F.lit("verdict "), verdict)).alias("items")))
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    rules = write_once(found.where(F.element_at("consequent", 1).isin(*names)).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(F.element_at("consequent", 1), 9, 10).alias("verdict"),
        "confidence", "support"))
    # A wider rule has one of the tokens, so the two meet in a join on tokens.
    wide = rules.select(F.col("tokens").alias("wide"), F.col("confidence").alias("sure"), F.col("verdict").alias("same"),
                        F.element_at("tokens", 1).alias("token"))
    redundant = (rules.withColumn("token", F.explode("tokens")).join(wide, "token")
                 .where((F.size("wide") < F.size("tokens")) & (F.col("same") == F.col("verdict"))
                        & (F.col("sure") >= F.col("confidence")) & (F.size(F.array_except("wide", "tokens")) == 0))
                 .select("tokens", "verdict").distinct())
    return write_once(rules.join(redundant, ["tokens", "verdict"], "left_anti"))


def rule_verdicts(urls: DataFrame, rules: DataFrame, tokens: str = "tokens") -> DataFrame:
    """The verdict of the surest mined rule for each distinct token set; none fits: ``allow``.

    Returns ``tokens`` and ``mined``.  Each rule is filed under one of its
    tokens; a URL looks up its own tokens only and then checks whole rules.
    Among equally sure rules the better supported, then ``block``, wins.
    """
    filed = rules.select(F.element_at("tokens", 1).alias("token"), F.col("tokens").alias("needed"), "verdict",
                         "confidence", "support")
    sets = urls.select(F.col(tokens).alias("tokens")).distinct()
    best = F.max(F.struct("confidence", "support", "verdict"))["verdict"]
    matched = (sets.withColumn("token", F.explode("tokens")).join(filed, "token")
               .where(F.size(F.array_except("needed", "tokens")) == 0)
               .groupBy("tokens").agg(best.alias("mined")))
    return matched


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row, in place of columns of these names.

    Listed ``rules`` decide where one fits.  They also label the rows from
    which association rules are mined, and these decide the rest.  A URL that
    no rule of either kind covers is allowed.
    """
    host, path = host_and_path(F.col(url))
    split = pages.withColumn("host", host).withColumn("path", path)
    ruled = split.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
    listed = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    tokens = url_tokens(F.col(url), F.col("host"), F.col("path"))
    judged = ruled.withColumn("_listed", listed).withColumn("_tokens", F.array_sort(tokens))
    mined = mined_rules(judged.where("rule is not null").select("_tokens", "_listed"), "_tokens", "_listed")
    verdicts = rule_verdicts(judged.where("rule is null"), mined, "_tokens").select(
        F.col("tokens").alias("_tokens"), F.col("mined").alias("_mined"))
    return (judged.join(verdicts, "_tokens", "left")
            .withColumn("verdict", F.coalesce("_listed", "_mined", F.lit("allow")))
            .drop("_tokens", "_listed", "_mined"))
