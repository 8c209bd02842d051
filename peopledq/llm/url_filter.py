"""Judges URLs by fixed rules, and the rest by the likelihood ratio of two character models.

Rules settle the URLs that they fit.  Those URLs are also the examples: accepted ones
train one Markov model of characters, rejected ones another.  Each model predicts a
character from up to three before it, and blends shorter contexts in by how many
different characters have followed the longer one (Witten-Bell).  A URL's score is the
mean over its characters of the difference in log-likelihood.  A fifth of the examples
is held out from training; the cutoff is the score that tells their two kinds apart
best.

Characters are folded to 31 kinds, so a model has at most a million entries, whatever it
is trained on, and may be broadcast.  Null and empty URLs score by the end mark alone.
With examples of one kind only, or none, the cutoff is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from peopledq.llm.tables import stored

#: Host and all its subdomains, start of the path, verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
ORDER = 3
KINDS = 31
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: str) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule(rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as ``rule`` and ``verdict``; else null."""
    fits = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        here = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(start)
        fits = F.when(here, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def grams(url: Column) -> Column:
    """Every character of the folded URL and of its end mark, each behind the three before it."""
    folded = F.regexp_replace(F.regexp_replace(F.translate(F.coalesce(url, F.lit("")), UPPER, LOWER), "[0-9]", "0"), r"(?s)[^a-z0/.]", "-")
    padded = F.concat(F.lit("^" * ORDER), folded, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(padded) - ORDER), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))


def ratios(counts: DataFrame) -> DataFrame:
    """For every ``gram``, the log-likelihood ratio of its last character, from its counts ``allow`` and ``block``."""
    kinds = ("allow", "block")
    last = lambda n: F.substring("gram", ORDER + 2 - n, n)
    model = counts.select("gram", *[F.lit(1.0 / KINDS).alias(f"p_{k}") for k in kinds])
    for n in range(1, ORDER + 2):
        # Counts of the last n characters, and of the n - 1 before the last.
        seen = counts.groupBy(last(n).alias("tail")).agg(*[F.sum(k).alias(k) for k in kinds])
        context = F.substring("tail", 1, n - 1)
        within = seen.groupBy(context.alias("context")).agg(
            *[F.sum(k).alias(f"n_{k}") for k in kinds], *[F.sum((F.col(k) > 0).cast("long")).alias(f"t_{k}") for k in kinds])
        seen = seen.withColumn("context", context).join(within, "context")
        model = model.withColumn("tail", last(n)).join(seen, "tail").select("gram", *[
            F.when(F.col(f"n_{k}") > 0, (F.col(k) + F.col(f"t_{k}") * F.col(f"p_{k}")) / (F.col(f"n_{k}") + F.col(f"t_{k}")))
            .otherwise(F.col(f"p_{k}")).alias(f"p_{k}") for k in kinds])
    return model.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def cutoff(examples: DataFrame) -> DataFrame:
    """One row: the ``cutoff`` that tells accepted and rejected examples (``verdict``, ``score``) apart best.

    The window holds one row for each hundredth of a mean log ratio, few for any number of examples.
    """
    steps = examples.groupBy((F.floor(F.col("score") * 100) / 100).alias("step")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block"))
    below, everywhere = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = lambda kind: F.try_divide(F.coalesce(F.sum(kind).over(below), F.lit(0)), F.sum(kind).over(everywhere))
    gains = steps.select("step", (share("block") - share("allow")).alias("gain"))
    return gains.agg(F.coalesce(F.max_by("step", "gain"), F.lit(0.0)).alias("cutoff"))


def judge(pages: DataFrame, *, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """One row per page row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the ``score`` of its URL."""
    judged = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url")).withColumns({"host": host("url"), "path": path("url")})
    urls = judged.select("url", "host", "path").distinct().select(
        "url", rule(rules)["verdict"].alias("verdict"),
        (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("held_out"))
    urls = stored(urls, "urls").withColumn("gram", F.explode(grams(F.col("url"))))
    trains = lambda kind: F.count_if((F.col("verdict") == kind) & ~F.col("held_out")).alias(kind)
    # URLs yet to be judged count too: the model then knows every context that it will meet.
    model = stored(ratios(stored(urls.groupBy("gram").agg(trains("allow"), trains("block")), "gram-counts")), "url-model")
    scores = stored(
        urls.join(F.broadcast(model), "gram").groupBy("url").agg(
            F.avg("ratio").alias("score"), F.first("verdict").alias("verdict"), F.first("held_out").alias("held_out")), "url-scores")
    least = cutoff(scores.where("held_out and verdict is not null"))
    by_model = F.when(F.col("score") >= F.col("cutoff"), "allow").otherwise("block")
    return (
        judged.withColumn("fits", rule(rules)).join(scores.select("url", "score"), "url").crossJoin(F.broadcast(least))
        .select("page_id", "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", by_model).alias("verdict"), "score"))
