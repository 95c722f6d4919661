"""URL filter: rules for hosts and paths first, a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path, trained on
a small table of labelled URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.llm.spark_tools import saved

#: Labelled URLs that the classifier is trained on at most; a larger table is sampled by hash.
TRAINING_URLS = 20_000
NGRAM = 4
FEATURES = 1 << 15

_PARTS = "://([^/?#]*)([^?#]*)"

#: Names of hosts and pages to block and to allow, from which examples are built.
BLOCKED_NAMES = "casino poker jackpot bets slots pills pharmacy viagra adult porn escort loans spam ads tracker malware"
ALLOWED_NAMES = (
    "news weather library museum school university recipes garden travel history science health music sport books "
    "maps city forum docs wiki shop photos theatre cinema kitchen nature animals physics letters village journal "
    "radio bridge river mountain family village-hall open-data web-design"
)


def example_urls(spark: SparkSession) -> DataFrame:
    """A small table of invented URLs (``url``, ``verdict``), with the same endings and paths for both verdicts."""
    forms = ("http://{}.example.com/en/1", "https://www.{}.example.org/de/25.html", "https://my-{}.example.net/fr/")
    names = [(x, "block") for x in BLOCKED_NAMES.split()] + [(x, "allow") for x in ALLOWED_NAMES.split()]
    return spark.createDataFrame([(form.format(x), v) for x, v in names for form in forms], "url string, verdict string")


def split_url(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z as a-z) and ``path``; both are empty for NULL and for URLs without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit("")) for i in (1, 2))
    return urls.withColumns(
        {"host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase), "path": path}
    )


def apply_rules(urls: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``rule``, the longest of ``rules`` (text, verdict) that fits host and path, and its ``verdict``.

    A rule's text is a host, which stands for its subdomains too, and the beginning of a path.
    Where none fits, both are NULL.
    """
    fits: Column = F.lit(None)
    for text, verdict in sorted(rules, key=lambda x: len(x[0])):
        host, slash, path = text.partition("/")
        same = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        value = F.struct(F.lit(text).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(same & F.startswith("path", F.lit(slash + path)), value).otherwise(fits)
    return urls.withColumn("rule", fits["rule"]).withColumn("verdict", fits["verdict"])


def train_classifier(labelled: DataFrame) -> PipelineModel | None:
    """A classifier from rows of ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).

    NULL without rows of both verdicts, as nothing can be learned then.
    """
    rows = labelled.where("verdict IN ('allow', 'block')").select("host", "path", "verdict")
    rows = saved(rows.orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(TRAINING_URLS))
    if rows.select("verdict").distinct().count() < 2:
        return None
    stages = [
        NGram(n=NGRAM, inputCol="letters", outputCol="ngrams"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="ngrams", outputCol="features"),
        LogisticRegression(maxIter=30, regParam=1e-3, labelCol="label", featuresCol="features"),
    ]
    label = (F.col("verdict") == "block").cast("double").alias("label")
    return Pipeline(stages=stages).fit(rows.select(_letters(), label))


def _letters() -> Column:
    return F.split(F.concat(F.lit("^"), "host", F.lit(" "), "path", F.lit("$")), "").alias("letters")


def filter_urls(
    urls: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame | None = None, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    The classifier decides where no rule fits.  It is trained on ``labelled`` (URLs with a
    verdict), or on the URLs that the rules decide.  Without examples of both verdicts it allows.
    NULL and malformed URLs are judged by the classifier like others.  Existing columns of the same
    names are replaced.
    """
    urls = apply_rules(split_url(urls, url), rules)
    model = train_classifier(urls.where("verdict IS NOT NULL") if labelled is None else split_url(labelled, url))
    if model is None:
        return urls.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    columns = urls.columns
    judged = model.transform(urls.select(F.struct(*columns).alias("row"), _letters()))
    learned = F.when(vector_to_array("probability")[1] > 0.5, "block").otherwise("allow")
    return judged.select("row.*", learned.alias("_learned")).select(
        *(F.coalesce(c, "_learned").alias(c) if c == "verdict" else c for c in columns)
    )
