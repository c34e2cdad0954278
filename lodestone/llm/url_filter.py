"""Allow or block URLs by rules and, where none fits, by a logistic regression.

The regression sees hashed character n-grams of host and path and is trained
from a small labelled table. Everything runs as DataFrame expressions and
Spark's own estimators.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _fits(rule: str) -> Column:
    host, _, path = rule.partition("/")
    same_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
    return same_host & F.col("path").startswith(f"/{path}")


def _grams(mark: str, text: Column, size: int) -> Column:
    """Character ``size``-grams of ``text``, marked so that host and path do not mix."""
    padded = F.concat(F.lit("^"), text, F.lit("$"))
    places = F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.lit(mark), F.substring(padded, i, F.lit(size))))


def with_grams(urls: DataFrame) -> DataFrame:
    """``urls`` plus ``host``, ``path`` and ``grams`` (3 to 5 characters of the host, 3 of the path)."""
    parts = urls.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    grams = [_grams("h", F.col("host"), n) for n in (3, 4, 5)] + [_grams("p", F.col("path"), 3)]
    return parts.withColumn("grams", F.concat(*grams))


def train(labelled: DataFrame, buckets: int = 1 << 14, strength: float = 0.01) -> PipelineModel:
    """Fit on ``labelled`` (url, blocked 0 or 1), a small table."""
    steps = [
        HashingTF(inputCol="grams", outputCol="_vector", numFeatures=buckets, binary=True),
        LogisticRegression(
            featuresCol="_vector", labelCol="blocked", rawPredictionCol="_raw", probabilityCol="_chance",
            predictionCol="_class", regParam=strength, maxIter=50,
        ),
    ]
    return Pipeline(stages=steps).fit(with_grams(labelled))


def judge_urls(urls: DataFrame, rules: dict[str, str], model: PipelineModel) -> DataFrame:
    """``urls`` plus ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance``.

    ``rules`` maps ``host/path`` to allow or block. A rule fits its host and all
    subdomains where the path starts with the rule's; the longest one that fits
    decides. Elsewhere ``rule`` is null and the model decides. A null url or one
    without ``://`` has an empty host and path and is judged like any other.
    Existing columns of these names are replaced.
    """
    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    rule = F.coalesce(*[F.when(_fits(r), F.lit(r)) for r in longest_first], F.lit(None).cast("string"))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    added = ("host", "path", "grams", "rule", "verdict", "block_chance", "_vector", "_raw", "_chance", "_class")
    judged = model.transform(with_grams(urls.drop(*added))).withColumn("rule", rule)
    judged = judged.withColumn("block_chance", F.get(vector_to_array("_chance"), F.lit(1)))
    by_model = F.when(F.col("block_chance") >= 0.5, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(by_rule, by_model)).drop("grams", "_vector", "_raw", "_chance", "_class")
