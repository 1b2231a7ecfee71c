"""Allow or block URLs: by rules where one fits, else by a trained classifier.

The classifier is a logistic regression on hashed character n-grams of host
and path, so that it knows parts of names and judges sites it has never seen.
All of it runs as DataFrame operations inside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.llm.tables import lowest_hashes

FEATURES = 1 << 15
SIZES = (3, 4, 5)
# At most this many labelled URLs are used, those with the lowest hashes.
LABELLED_URLS = 20_000


class Rule(NamedTuple):
    """Holds for ``host`` and its subdomains where the URL's path begins with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct with ``rule`` and ``verdict``, or null.

    Of equally long rules the last in alphabetical order wins. Each rule is an
    expression of the plan: meant for lists kept by hand.
    """
    found = [
        F.when(
            ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def with_parts(rows: DataFrame) -> DataFrame:
    return rows.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))


def fit_url_model(labelled: DataFrame) -> PipelineModel | None:
    """Fit to rows with ``url`` and ``bad`` (0 or 1); rows with a null are passed over.

    Returns None if the usable labels are all alike or missing.
    """
    usable = with_parts(labelled.select("url", F.col("bad").cast("double").alias("bad")).dropna())
    sample = lowest_hashes(usable, LABELLED_URLS, "url", "bad")
    if sample.select("bad").distinct().count() < 2:
        return None
    # The marks ^, | and $ tell the ends of host and path from their middles.
    letters = SQLTransformer(statement="SELECT *, split(concat('^', host, '|', path, '$'), '') AS _letters FROM __THIS__")
    grams = [NGram(n=n, inputCol="_letters", outputCol=f"_grams{n}") for n in SIZES]
    joined = SQLTransformer(statement=f"SELECT *, concat({', '.join(f'_grams{n}' for n in SIZES)}) AS _grams FROM __THIS__")
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")
    regression = LogisticRegression(
        featuresCol="_features", labelCol="bad", predictionCol="_bad", probabilityCol="_chances", rawPredictionCol="_raw",
        regParam=0.001, maxIter=50, standardization=False,
    )
    return Pipeline(stages=[letters, *grams, joined, hashed, regression]).fit(sample)


def judged_urls(pages: DataFrame, rules: Sequence[Rule], model: PipelineModel | None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to ``pages``.

    A missing URL, or one without ``://``, has an empty host and path; no rule
    fits it, and it is judged like any other by the model. Without a model
    what no rule covers is allowed. Columns of ``pages`` named like a new one
    are replaced; names beginning with ``_`` are used inside.
    """
    split = with_parts(pages)
    scored = model.transform(split) if model else split.withColumn("_bad", F.lit(0.0))
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(F.col("_bad") == 1, "block").otherwise("allow"))
    judged = scored.withColumn("_rule", longest_rule(rules)).withColumn("rule", F.col("_rule.rule")).withColumn("verdict", verdict)
    return judged.select(*dict.fromkeys([*pages.columns, "host", "path", "rule", "verdict"]))
