"""Allow or block web pages by their URL.

A short list of host and path rules decides the pages it fits. It also labels
examples: association rules mined from the token combinations of decided URLs
judge the pages that the list says nothing about.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.llm.storage import stored


class Rule(NamedTuple):
    """A rule for a host with all its subdomains, and for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


#: Which parts of the crawl are wanted.
CRAWL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9
#: The verdict where no rule of either kind fits.
DEFAULT = "allow"
#: Host labels and path segments that are tokens of their own; what follows them is one more token.
SINGLE_PARTS = 4


def host_of(url: Column) -> Column:
    """Lower-cased (A-Z) text between the first ``://`` and ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fitting = F.when(fits, found).otherwise(fitting)
    return fitting


def url_tokens(host: Column, path: Column) -> Column:
    """What a URL is made of: host labels by their place from the right, and path segments by depth.

    Digits count as one sign, so numbered pages share a token. The fifth and all
    further labels or segments are one token, which bounds their combinations.
    """

    def some(parts: Column, first: int) -> Column:
        end = F.slice(parts, first + SINGLE_PARTS, F.greatest(F.size(parts), F.lit(1)))
        rest = F.when(F.size(end) > 0, F.array(F.array_join(end, "/"))).otherwise(F.array().cast("array<string>"))
        return F.concat(F.slice(parts, first, SINGLE_PARTS), rest)

    labels = some(F.reverse(F.split(host, r"\.")), 1)
    parts = some(F.split(F.regexp_replace(path, r"\d+", "0"), "/"), 2)
    placed = lambda kind: lambda text, k: F.concat(F.lit(kind), k.cast("string"), F.lit(":"), text)
    return F.array_distinct(F.concat(F.transform(labels, placed("host")), F.transform(parts, placed("path"))))


def mine_rules(
    labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Token combinations that foretell a verdict: ``tokens``, ``verdict``, ``confidence``, ``support``.

    ``labelled`` has an array ``tokens`` (at most ten, so combinations stay
    few) and a ``verdict``. Each distinct URL pattern counts as often as it
    occurs. A combination is dropped if a part of it foretells the same verdict
    at least as surely. No more than ten tokens a page over the minimum
    support bound the number of rules, whatever the number of pages.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0].startswith("verdict:")).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring(F.col("consequent")[0], len("verdict:") + 1, 1000).alias("verdict"),
        "confidence",
        "support",
    )
    found = stored(found.where(~F.exists("tokens", lambda t: t.startswith("verdict:"))), "rules")
    part = found.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("surer"))
    within = (
        (found.verdict == part.verdict)
        & (F.size("part") < F.size("tokens"))
        & (F.size(F.array_except("part", "tokens")) == 0)
        & (F.col("surer") >= found.confidence)
    )
    return found.join(part, within, "left_anti")


def mined_verdicts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest fitting rule's verdict for each distinct ``tokens`` of ``pages``: ``tokens``, ``mined``.

    Rules are looked up by their first token, then compared in full. Ties go to
    the better supported rule, then to ``block``.
    """
    index = rules.select(
        F.col("tokens")[0].alias("token"), F.col("tokens").alias("needed"), "verdict", "confidence", "support"
    )
    return (
        pages.select("tokens")
        .distinct()
        .withColumn("token", F.explode("tokens"))
        .join(index, "token")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max(F.struct("confidence", "support", "verdict")).getField("verdict").alias("mined"))
    )


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = CRAWL_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    The longest fitting listed rule decides. Else the mined rules do, and where
    none fits the page is allowed. A null URL, or one without ``://``, has an
    empty host and path. Repeated pages are judged alike; columns of these names
    in ``pages`` are replaced. If the list decides no page there is nothing to
    learn from and the rest is allowed.
    """
    url = F.col("url")
    # The page's own columns are kept aside, whatever their names.
    placed = pages.select(F.struct(*pages.columns).alias("page"), host_of(url).alias("host"), path_of(url).alias("path"))
    listed = placed.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    listed = listed.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    examples = listed.where("listed is not null").select("tokens", F.col("listed.verdict").alias("verdict"))
    open_pages = listed.where("listed is null")
    mined = stored(mined_verdicts(open_pages, mine_rules(examples)), "mined")
    verdict = F.coalesce(F.col("listed.verdict"), F.col("mined"), F.lit(DEFAULT)).alias("verdict")
    own = [F.col("page")[name].alias(name) for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    judged = listed.join(mined, "tokens", "left")
    return judged.select(*own, "host", "path", F.col("listed.rule").alias("rule"), verdict)


def crawl_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the crawled pages are wanted, and the listed rule that says so."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
