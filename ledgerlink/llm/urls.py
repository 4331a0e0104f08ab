"""Filtering URLs by rules and, where none fits, by how they are spelled.

The URLs that rules allow or block teach two character models, one for accepted
and one for rejected URLs.  Each predicts a character from the two before it,
falling back on one and none as far as those were rare.  A URL without a rule is
allowed if the log-likelihood ratio per character is above a threshold set on
ruled URLs that the models haven't seen.  Characters are folded to a fixed
alphabet, so the models are one table whose size doesn't depend on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlink.llm.text import ascii_lower
from ledgerlink.sources.store import materialize

# Digits count as 0, all characters that aren't listed as one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0:/.-_?=&%#+~,@"
SYMBOLS = len(ALPHABET) + 1
FOLDS = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of ``url``; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (host, then path) for the host or a parent domain."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found)


def character_grams(url: Column) -> Column:
    """For each character of ``url`` the number of it and the two before it."""
    folded = F.translate(ascii_lower(F.coalesce(url, F.lit(""))), "123456789", "000000000")
    codes = F.transform(F.regexp_extract_all(folded, F.lit("(?s)(.)"), F.lit(1)), lambda c: F.instr(F.lit(ALPHABET), c))
    zero = F.array(F.lit(0))
    # Zipped rather than looked up by position: that would work out the codes anew for each character.
    before = F.zip_with(F.concat(zero, zero, codes), F.concat(zero, codes), lambda a, b: a * SYMBOLS + b)
    return F.filter(F.zip_with(before, codes, lambda ab, c: ab * SYMBOLS + c), lambda g: g.isNotNull())


def log_ratios(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """``(gram, ratio)``: the log-likelihood ratio of every possible gram.

    ``counts`` has ``gram, accepted, rejected``.  Each order is smoothed with the
    next shorter one, weighted by the number of different characters seen.
    """
    gram = F.col("id")
    table = (
        spark.range(SYMBOLS**3).join(counts.withColumnRenamed("gram", "id"), "id", "left").na.fill(0)
        .withColumns({"_ab": F.floor(gram / SYMBOLS), "_bc": gram % (SYMBOLS**2), "_c": gram % SYMBOLS})
        .withColumn("_b", F.col("_ab") % SYMBOLS)
    )
    pair, after, single, all_ = (Window.partitionBy(*c) for c in (["_ab"], ["_b"], ["_c"], []))
    logs = []
    for n in ("accepted", "rejected"):
        both = F.sum(n).over(Window.partitionBy("_bc"))
        first = F.row_number().over(Window.partitionBy("_bc").orderBy("id")) == 1
        table = table.withColumns({"_n2": both, "_first": first})
        kinds = F.sum(F.when(F.col("_first") & (F.col("_n2") > 0), 1).otherwise(0)).over(after)
        p0 = (F.sum(n).over(single) + 1) / (F.sum(n).over(all_) + SYMBOLS)
        p1 = (F.col("_n2") + (kinds + 1) * p0) / (F.sum(n).over(after) + kinds + 1)
        seen = F.sum(F.when(F.col(n) > 0, 1).otherwise(0)).over(pair)
        p2 = (F.col(n) + (seen + 1) * F.col(f"_p1{n}")) / (F.sum(n).over(pair) + seen + 1)
        table = table.withColumn(f"_p1{n}", p1).withColumn(f"_p2{n}", p2)
        logs.append(F.log(f"_p2{n}"))
    return table.select(F.col("id").alias("gram"), (logs[0] - logs[1]).alias("ratio"))


def spelling_scores(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """``(_spelled, score)``: the mean log-likelihood ratio per character of each distinct URL."""
    grams = urls.select(F.col("_url").alias("_spelled")).distinct().select("_spelled", F.explode(character_grams(F.col("_spelled"))).alias("gram"))
    return grams.join(F.broadcast(ratios), "gram").groupBy("_spelled").agg(F.avg("ratio").alias("score"))


def url_verdicts(
    pages: DataFrame, allow: Sequence[str], block: Sequence[str], id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``(id, host, path, rule, verdict, score)`` for every row.

    ``verdict`` is ``allow`` or ``block``; ``score`` is the log-likelihood ratio
    per character, null where a rule decides.  A null URL is an empty one.  If
    the rules allow or block no URL at all, there is nothing to compare with and
    URLs without a rule are allowed.  Repeated rows are judged alike.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*allow, *block]))
    judged = judged.withColumn("_ruled", F.when(F.col("rule").isin(*allow), 1).when(F.col("rule").isin(*block), 0))

    part = F.pmod(F.xxhash64("_url"), F.lit(FOLDS))
    ruled = judged.where("_ruled is not null")
    taught = ruled.where(part != 0).select("_ruled", F.explode(character_grams(F.col("_url"))).alias("gram"))
    counts = materialize(
        taught.groupBy("gram").agg(F.sum("_ruled").alias("accepted"), F.sum(1 - F.col("_ruled")).alias("rejected"))
    )
    ratios = materialize(log_ratios(spark, counts))

    # The threshold with the most accepted URLs above and rejected ones below it, by share.
    unseen = ruled.where(part == 0)
    steps = (
        unseen.join(spelling_scores(unseen, ratios), F.col("_url") == F.col("_spelled"))
        .groupBy(F.round("score", 2).alias("_step"))
        .agg(F.sum("_ruled").alias("_yes"), F.sum(1 - F.col("_ruled")).alias("_no"))
    )
    below = Window.orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()

    def share_below(n: str) -> Column:
        return F.coalesce(F.try_divide(F.sum(n).over(below), F.sum(n).over(everything)), F.lit(0.0))

    gain = share_below("_no") - share_below("_yes")
    between = (F.col("_step") + F.coalesce(F.lag("_step").over(Window.orderBy("_step")), F.col("_step") - 1)) / 2
    placed = steps.select("_step", between.alias("_between"), gain.alias("_gain"))
    best = placed.agg(F.max_by("_between", F.struct("_gain", -F.col("_step")))).first()[0]
    both = counts.agg(F.sum("accepted") * F.sum("rejected")).first()[0]

    open_ = judged.where("_ruled is null")
    scored = judged.join(spelling_scores(open_, ratios), F.col("_ruled").isNull() & (F.col("_url") == F.col("_spelled")), "left")
    least = (best or 0.0) if both else float("-inf")
    spelled = F.coalesce(F.col("score"), F.lit(0.0)) >= least
    allowed = F.coalesce(F.col("_ruled") == 1, spelled)
    return scored.select(
        F.col("_id").alias(id_col), "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"), "score"
    )
