"""URL filtering by host rules and, for URLs without a rule, by the ratio of two
character models, one of accepted and one of rejected URLs.

The models are smoothed Markov models of variable order: the chance of a
character after three others falls back on two, one and none as evidence gets
thin. Everything is DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: (host and path prefix, verdict). A rule covers its host and all subdomains.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))
#: Characters the models look at together: the last one given the others.
ORDER = 4
#: URLs are folded to 32 signs (a-z, 0 for digits, four marks and ``^`` before
#: the start), so a model has at most 32**ORDER entries: a million short rows.
SIGNS = 32
#: Weight of the shorter context against the counts of the longer.
SMOOTHING = 4.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """What follows the first ``://``: the host up to ``/``, ``?`` or ``#`` with
    A-Z lower-cased, and the path from there up to ``?`` or ``#``. Both are
    empty for NULL and for URLs without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: str, path: str, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL
    if none does."""
    found = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((F.col(host) == rule_host) | F.endswith(F.col(host), F.lit(f".{rule_host}"))) & F.startswith(
            F.col(path), F.lit(slash + rule_path))
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def _grams(url: str) -> Column:
    """Each character of a folded URL with those before it; NULL for no URL."""
    plain = F.translate(url, _UPPER + "123456789", _LOWER + "0" * 9)
    folded = F.concat(F.lit("^" * (ORDER - 1)), F.regexp_replace(plain, r"[^a-z0/.\-]", "~"))
    return F.when(F.length(url) > 0, F.transform(
        F.sequence(F.lit(1), F.length(url)), lambda i: F.substring(folded, i, F.lit(ORDER))))


def train(urls: DataFrame) -> DataFrame:
    """``gram`` and ``weight``, the log ratio of its last character's chance in
    accepted and in rejected URLs, for every gram of ``urls`` (columns ``url``
    and ``accepted``: true, false, or NULL where it is not known)."""
    counts = (urls.select("accepted", F.explode(_grams("url")).alias("gram")).groupBy("gram")
              .agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")))
    total = counts.agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")).first()

    def chance(kind: str) -> Column:
        def longer(shorter: Column, length: int) -> Column:
            ending = F.substring("gram", ORDER + 1 - length, length)
            context = F.substring("gram", ORDER + 1 - length, length - 1)
            seen = F.sum(kind).over(Window.partitionBy(ending))
            after = F.sum(kind).over(Window.partitionBy(context)) if length > 1 else F.lit(total[kind] or 0)
            return (seen + SMOOTHING * shorter) / (after + SMOOTHING)

        return reduce(longer, range(1, ORDER + 1), F.lit(1 / SIGNS))

    return counts.select("gram", F.ln(chance("accepted") / chance("rejected")).alias("weight"))


def score(urls: DataFrame, model: DataFrame) -> DataFrame:
    """``row`` (all columns of ``urls``) and ``score``: the log ratio of the two
    models for ``url``, per character; 0 for an empty or NULL URL. The model is
    broadcast, as its size is bounded."""
    return (urls.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("position"), "url")
            .select("row", "position", F.explode_outer(_grams("url")).alias("gram"))
            .join(F.broadcast(model), "gram", "left")
            .groupBy("position", "row").agg(F.coalesce(F.avg("weight"), F.lit(0.0)).alias("score"))
            .select("row", "score"))


def calibrate(scored: DataFrame) -> float:
    """The threshold, in steps of 0.01, that best tells accepted from rejected
    URLs in ``scored`` (columns ``accepted``, ``score``): the shares of both
    that it judges rightly have the greatest sum. 0 unless there are both."""
    steps = (scored.groupBy(F.round("score", 2).alias("score"))
             .agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
             .orderBy("score").collect())
    good, bad = sum(s.good for s in steps), sum(s.bad for s in steps)
    best, threshold, lost, caught = -1.0, 0.0, 0, 0
    for step in steps if good and bad else ():
        if (gain := caught / bad - lost / good) > best:
            best, threshold = gain, step.score - 0.005
        lost, caught = lost + step.good, caught + step.bad
    return threshold


def filter_urls(urls: DataFrame, url_col: str = "url", rules=RULES) -> DataFrame:
    """``row`` (all columns of ``urls``), ``host``, ``path``, ``rule``,
    ``verdict`` (``allow`` or ``block``) and ``score``. The rule decides where
    there is one. The models learn from the URLs that rules decide, four fifths
    for the counts and the rest for the threshold, and judge the others."""
    host, path = host_and_path(url_col)
    judged = urls.select(F.struct("*").alias("row"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", matching_rule("host", "path", rules))
    known = judged.select("url", (F.col("rule.verdict") == "allow").alias("accepted"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    model = train(known.withColumn("accepted", F.when(~held_out, F.col("accepted"))))
    checked = score(known.where(held_out & F.col("accepted").isNotNull()), model)
    threshold = calibrate(checked.select("row.accepted", "score"))
    own = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return score(judged, model).select(
        F.col("row.row").alias("row"), "row.host", "row.path", F.col("row.rule.rule").alias("rule"),
        F.coalesce("row.rule.verdict", own).alias("verdict"), "score")


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("row.page_id", "host", "path", "rule", "verdict", "score")
