"""URL filters: hand-written rules first, then boosted trees over how an address is written.

The trees see only the address: its lengths, depth, digits, entropy and parameters, and how common
and how often blocked its host's suffix is among the labelled URLs.  Spark trains them on all
labelled URLs, however many there are.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Suffixes that the model remembers figures of: the most frequent ones among the labelled URLs.
SUFFIXES = 1000
#: Labelled URLs that a suffix's blocked share is steadied with, at the rate of all.
STEADY = 20

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def suffix_of(host: Column) -> Column:
    """The host's last two labels."""
    return F.substring_index(host, ".", -2)


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of length, rule and verdict; null where none does.

    Every address is held against every rule, which suits a list that people write by hand.
    """
    fits = [
        F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), F.struct(
            F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length: int, rule: string, verdict: string>")


def lexical_features(url: str | None) -> list[float]:
    """Length, host length, depth, labels of the host, digit ratio, entropy, parameters and hyphens."""
    data = (url or "").encode()
    address, _, query = data.partition(b"#")[0].partition(b"?")
    host, _, path = address.partition(b"://")[2].partition(b"/")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = counts[counts > 0] / max(len(data), 1)
    return [
        math.log1p(len(data)), float(len(host)), float(sum(map(bool, path.split(b"/")))), float(host.count(b".") + 1),
        float(counts[48:58].sum()) / max(len(data), 1), float(-(shares * np.log2(shares)).sum()),
        float(sum(map(bool, query.split(b"&")))), float(host.count(b"-")),
    ]


@dataclass
class UrlModel:
    """The trees (none where the labels have one class), that class's probability, and suffix figures."""

    trees: GBTClassificationModel | None
    rate: float
    suffixes: dict[str, tuple[float, float]] = field(default_factory=dict)

    def features(self, url: Column) -> Column:
        """The lexical features and the suffix's share of labelled URLs and of blocked ones."""
        known, other = self.suffixes, (0.0, self.rate)

        @F.pandas_udf("array<double>")
        def measure(urls: pd.Series, suffixes: pd.Series) -> pd.Series:
            return pd.Series([[*lexical_features(u), *known.get(s, other)] for u, s in zip(urls, suffixes)])

        return array_to_vector(measure(url, suffix_of(host_of(url))))


def train(labelled: DataFrame, rounds: int = 20, depth: int = 3) -> UrlModel:
    """Fit the trees to ``labelled`` (url, blocked: boolean); rows with a null in either are no examples.

    With one class only, or no example, every URL gets that class, or is allowed.
    """
    rows = labelled.where("url is not null and blocked is not null").select("url", F.col("blocked").cast("double").alias("label"))
    per_suffix = rows.groupBy(suffix_of(host_of(F.col("url"))).alias("suffix")).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("bad"))
    total = per_suffix.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    if not total.n or total.bad in (0, total.n):
        return UrlModel(None, 1.0 if total.n and total.bad else 0.0)
    rate = total.bad / total.n
    common = per_suffix.orderBy(F.desc("n"), "suffix").limit(SUFFIXES).collect()
    model = UrlModel(None, rate, {r.suffix: (r.n / total.n, (r.bad + STEADY * rate) / (r.n + STEADY)) for r in common})
    examples = rows.select("label", model.features(F.col("url")).alias("features"))
    model.trees = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.2, seed=11).fit(examples)
    return model


def judge_urls(pages: DataFrame, rules: list[Rule], model: UrlModel) -> DataFrame:
    """Each row's page_id, host, path, the rule that decides (or null), verdict and blocked probability.

    A null URL, or one without ``://``, has an empty host and path; no rule fits it, and the model
    judges what there is.  Repeated rows get the same verdict.  Other columns are ignored.
    """
    url = F.col("url")
    rows = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    if model.trees is None:
        scored = rows.withColumn("blocked_score", F.lit(model.rate))
    else:
        trees = model.trees.setFeaturesCol("features").setPredictionCol("").setRawPredictionCol("").setProbabilityCol("chance")
        scored = trees.transform(rows.withColumn("features", model.features(url))).withColumn("blocked_score", vector_to_array("chance")[1])
    verdict = F.coalesce("found.verdict", F.when(F.col("blocked_score") > 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "blocked_score")
