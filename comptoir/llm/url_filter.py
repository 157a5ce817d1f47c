"""Allow or block URLs by host rules, and by a model where no rule fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.text import lower_ascii, whole_row
from comptoir.operators.loads import keep

FEATURES = ["chars", "host_chars", "depth", "labels", "digits", "hyphens", "entropy", "params", "last", "last_two"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    parts = r"://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(text, parts, 1)), F.regexp_extract(text, parts, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``host/path`` rules that fits a URL, else NULL.

    A rule fits its host and all subdomains, for paths that start as it does.
    """
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        under = (host == name) | host.endswith(f".{name}")
        found.append(F.when(under & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _lexical(urls: DataFrame) -> DataFrame:
    """Numbers read from the URL's characters."""
    size = F.greatest(F.length("url"), F.lit(1))
    letters = F.array_distinct(F.split(F.col("host"), ""))
    times = lambda c: F.length("host") - F.length(F.replace(F.col("host"), c))
    bits = F.aggregate(F.transform(F.filter(letters, lambda c: c != ""), times), F.lit(0.0), lambda a, n: a - n / F.length("host") * F.log2(n / F.length("host")))
    labels = F.split("host", r"\.")
    return urls.select(
        "*",
        F.length("url").cast("double").alias("chars"),
        F.length("host").cast("double").alias("host_chars"),
        F.regexp_count("path", F.lit("/[^/]")).cast("double").alias("depth"),
        F.size(labels).cast("double").alias("labels"),
        (F.regexp_count("url", F.lit("[0-9]")) / size).alias("digits"),
        F.regexp_count("host", F.lit("-")).cast("double").alias("hyphens"),
        F.coalesce(bits, F.lit(0.0)).alias("entropy"),
        F.regexp_count("url", F.lit("[?&][^=&#]+=")).cast("double").alias("params"),
        F.element_at(labels, -1).alias("suffix"),
        F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".").alias("suffix_two"),
    )


def _blocked_share(labelled: DataFrame, name: str, *by: str) -> DataFrame:
    """Share of blocked URLs per suffix, drawn towards one half when few."""
    return labelled.groupBy(*by).agg(((F.sum("label") + 1.0) / (F.count("*") + 2.0)).alias(name))


def judge_urls(urls: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, rounds: int = 10, depth: int = 4) -> DataFrame:
    """Verdict ``allow`` or ``block`` for every URL.

    Takes a column ``url`` and returns all columns plus ``host``, ``path``,
    ``rule`` and ``verdict``; columns of these names are replaced.  ``rules``
    maps ``host/path`` rules to verdicts and the longest fitting one decides.
    Other URLs are judged by gradient-boosted trees on lexical features,
    trained on ``labelled`` (``url``, ``label`` 1 to block), or without it on
    the URLs that a rule decides.  With no example of one of the two classes
    there is nothing to learn and the other class is the verdict; without any
    example it is ``allow``.  A NULL URL has empty host and path and is judged
    like an empty one.
    """
    host, path = split_url(F.col("url"))
    taken = ("host", "path", "rule", "verdict")
    urls = urls.drop(*taken)
    given = urls.select(whole_row(urls).alias("row"), "url", host.alias("host"), path.alias("path"))
    judged = given.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    if labelled is None:
        examples = judged.where("rule is not null").select("url", "host", "path", (by_rule == "block").cast("double").alias("label"))
    else:
        examples = labelled.select("url", host.alias("host"), path.alias("path"), F.col("label").cast("double"))
    examples = _lexical(examples.where("url is not null")).withColumn("fold", F.crc32(F.col("url").cast("binary")) % 2)
    examples = keep(examples, "url-examples")
    classes = [row["label"] for row in examples.select("label").distinct().limit(2).collect()]
    if len(classes) < 2:
        verdict = F.lit("block" if classes == [1.0] else "allow")
        return judged.select("row.*", "host", "path", "rule", F.coalesce(by_rule, verdict).alias("verdict"))
    # An example's suffix shares come from the other half of the examples, so
    # that the trees can't read its own label from them.
    other = examples.withColumn("fold", 1 - F.col("fold"))

    def with_shares(df: DataFrame, source: DataFrame, *fold: str) -> DataFrame:
        for name, suffix in (("last", "suffix"), ("last_two", "suffix_two")):
            df = df.join(_blocked_share(source, name, suffix, *fold), [suffix, *fold], "left")
        return df.fillna(0.5, ["last", "last_two"])

    trees = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(maxIter=rounds, maxDepth=depth, seed=1, labelCol="label", predictionCol="blocked", maxMemoryInMB=64),
    ]).fit(keep(with_shares(examples, other, "fold"), "url-features"))
    distinct = keep(judged.where("rule is null").select(F.coalesce("url", F.lit("")).alias("url"), "host", "path").distinct(), "urls")
    scored = trees.transform(with_shares(_lexical(distinct), examples)).select(F.col("url").alias("judged_url"), "blocked")
    verdict = F.coalesce(by_rule, F.when(F.col("blocked") == 1, "block").otherwise("allow"))
    return judged.join(scored, F.coalesce("url", F.lit("")) == F.col("judged_url"), "left").select("row.*", "host", "path", "rule", verdict.alias("verdict"))
