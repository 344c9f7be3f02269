"""Allow or block URLs by written rules and by rules mined from labelled URLs.

Written rules name a host and a path start; the longest that fits decides.  For
the other URLs, FP-growth finds combinations of URL tokens that go with blocked
labels.  Only rules with enough support and confidence stay, and each is looked
up through one of its tokens, so a URL meets few rules.

Everything is DataFrame or SQL work in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AUTHORITY_AND_PATH = "://([^/?#]*)([^?#]*)"
BLOCKED = "label:blocked"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, lower-cased; empty for NULL or no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, AUTHORITY_AND_PATH, 1), F.lit("")),
                       UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty for NULL or no ``://``."""
    return F.coalesce(F.regexp_extract(url, AUTHORITY_AND_PATH, 2), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """At most five tokens: top-level domain, domain, subdomains, first folder, file ending.

    One token for each part bounds the combinations of a URL at 31, however long
    it is.  Digits become ``0``, so numbered pages share their tokens.
    """
    labels = F.split(F.regexp_replace(host, ":[0-9]*$", ""), r"\.")
    folder = F.regexp_extract(path, "^/+([^/]+)/", 1)
    ending = F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1)
    parts = {"top": F.element_at(labels, -1),
             "domain": F.try_element_at(labels, F.lit(-2)),
             "sub": F.array_join(F.slice(labels, 1, F.greatest(F.size(labels) - 2, F.lit(0))), "."),
             "folder": folder, "ending": ending}
    named = F.array(*[F.when(value != "", F.concat(F.lit(f"{name}:"), F.regexp_replace(value, "[0-9]+", "0")))
                      for name, value in parts.items()])
    return F.array_sort(F.array_compact(named))


def mine_block_rules(labelled: DataFrame, min_support: float = 0.005,
                     min_confidence: float = 0.8) -> DataFrame:
    """Token combinations that go with blocked URLs.

    ``labelled`` has ``url`` and ``blocked`` (boolean).  Returns ``tokens``,
    ``confidence`` and ``support``.  A URL has at most 31 combinations, so there
    are at most ``31 / min_support`` rules at any input size.  Rows with a NULL
    label are not used; without labelled rows there are no rules.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    baskets = labelled.filter(F.col("blocked").isNotNull()).select(
        F.concat(url_tokens(host, path),
                 F.when(F.col("blocked"), F.array(F.lit(BLOCKED)))
                 .otherwise(F.array().cast("array<string>"))).alias("items"))
    if baskets.isEmpty():
        return labelled.sparkSession.createDataFrame(
            [], "tokens array<string>, confidence double, support double")
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    return mined.associationRules.filter(F.col("consequent")[0] == BLOCKED).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", "support")


def written_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest key of ``rules`` that fits; NULL if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        of_host, slash, of_path = rule.partition("/")
        fits = ((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(slash + of_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: Mapping[str, str],
                min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Adds host, path, rule and verdict to ``pages``, which has a ``url``.

    The verdict is that of the longest written rule; else ``block`` if a mined
    rule's tokens are all in the URL, else ``allow``.  A NULL URL has an empty
    host and path and is allowed.  Each row gives one row, repeated ones too;
    columns of ``pages`` named like a new one are replaced.
    """
    parsed = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    parsed = parsed.withColumns({"rule": written_rule(F.col("host"), F.col("path"), rules),
                                 "_tokens": F.array_join(url_tokens(F.col("host"), F.col("path")), " ")})
    mined = mine_block_rules(labelled, min_support, min_confidence).select(
        F.col("tokens").alias("needed"), F.col("tokens")[0].alias("token"))
    # URLs that differ only in numbers share their tokens and are matched once
    blocked = (parsed.filter(F.col("rule").isNull()).select("_tokens").distinct()
               .withColumn("have", F.split("_tokens", " "))
               .withColumn("token", F.explode("have"))
               .join(F.broadcast(mined), "token")
               .filter(F.size(F.array_except("needed", "have")) == 0)
               .select("_tokens", F.lit(True).alias("_blocked")).distinct())
    by_rule = F.create_map(*[F.lit(x) for item in sorted(rules.items()) for x in item]) if rules \
        else F.create_map().cast("map<string,string>")
    return (parsed.join(blocked, "_tokens", "left")
            .withColumn("verdict", F.coalesce(by_rule[F.col("rule")], F.when(F.col("_blocked"), "block"),
                                              F.lit("allow")))
            .drop("_tokens", "_blocked"))
