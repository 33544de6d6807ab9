"""Document quality from the text and from the site it stands on.

A logistic model gives each document's evidence from its characters and words. How much of a
site is good is estimated top down by empirical Bayes: a host's rate is shrunk towards the
rate of all documents, the rate of a path of the host towards the host's, each by the number
of documents that the variance between the groups warrants. A document's posterior combines
its own evidence with the rate of its path, computed without the document itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.sources.storage import cut_lineage

_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-?",
    b"!",
    b"#*$%&|<>~^=+_\\/@{}[]`",
    b" \t\r\n",
)
_MEMBERS = np.array([[byte in members for members in _CLASSES] for byte in range(256)], float)


def text_features(text: str) -> np.ndarray:
    """Shares of character classes, word length, distinct words and length of a text."""
    raw = text.encode()
    words = raw.split()
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _MEMBERS / max(1, len(raw))
    return np.array(
        [
            *np.sqrt(shares),
            len(raw) / (len(words) + 1) / 10,
            len(set(words)) / (len(words) + 1),
            np.log1p(len(words)) / 10,
        ]
    )


@dataclass(frozen=True)
class Evidence:
    """Log-odds model of a good document; ``prior`` is the log-odds of its training rows."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def log_odds(self, text: Column) -> Column:
        """Evidence of each whole text beyond the prior; a null text counts as empty."""
        weights, offset = np.array(self.weights), self.bias - self.prior

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return pd.Series([float(text_features(t) @ weights) + offset for t in texts], dtype="float64")

        return score(F.coalesce(text, F.lit("")))


def fit_evidence(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Evidence:
    """Fit on at most ``sample`` labelled documents, drawn by a hash of the id.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with a null are left out. Without
    labels of both kinds there is no evidence: every text scores 0.
    """
    drawn = (
        labels.select("doc_id", "quality").dropna().distinct().orderBy(F.xxhash64("doc_id"), "quality").limit(sample)
    )

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    rows = cut_lineage(
        docs.select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
        .select(
            features(F.coalesce("text", F.lit(""))).alias("values"), F.col("quality").cast("double").alias("label")
        )
    )
    good, total = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if not 0 < good < total:
        return Evidence((0.0,) * (len(_CLASSES) + 3), 0.0, 0.0)
    model = LogisticRegression(regParam=1e-3).fit(rows.select(array_to_vector("values").alias("features"), "label"))
    return Evidence(tuple(map(float, model.coefficients)), model.intercept, float(np.log(good / (total - good))))


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _strength(groups: DataFrame) -> float:
    """Documents' worth of the prior: variance within groups over variance between them.

    By the method of moments from each group's ``n``, ``total`` and ``squares``.
    """
    n, total, squares, of_means, count = groups.agg(
        F.sum("n"), F.sum("total"), F.sum("squares"), F.sum(F.col("total") * F.col("total") / F.col("n")), F.count("*")
    ).first()
    if not n or count < 2 or n <= count:
        return 1.0
    within = max((squares - of_means) / (n - count), 1e-9)
    between = (of_means - total * total / n - (count - 1) * within) / n
    return float(np.clip(within / max(between, 1e-9), 1.0, 1e4))


def site_rates(scored: DataFrame) -> DataFrame:
    """Shrunken quality rates by (host, path) from documents with host, path and probability.

    Returns host, path, n, total (the sum of probabilities), host_rate and strength, from which
    a document's own share can still be taken out.
    """
    p = F.col("probability")
    paths = cut_lineage(
        scored.groupBy("host", "path").agg(
            F.count("*").alias("n"), F.sum(p).alias("total"), F.sum(p * p).alias("squares")
        )
    )
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    overall = hosts.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    by_host, by_path = _strength(hosts), _strength(paths)
    rate = (F.col("total") + by_host * overall) / (F.col("n") + by_host)
    return cut_lineage(
        paths.join(hosts.select("host", rate.alias("host_rate")), "host").select(
            "host", "path", "n", "total", "host_rate", F.lit(by_path).alias("strength")
        )
    )


def judge_quality(
    docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", threshold: float = 0.5
) -> DataFrame:
    """The rows of ``docs`` with a struct ``quality``: evidence, site_rate, posterior and kept.

    ``host`` and ``path`` name the columns that say where a document stands; a null counts as a
    place of its own. A column already called ``quality`` is replaced. A document is kept when
    its posterior reaches ``threshold``.
    """
    evidence = fit_evidence(docs, labels)
    place = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (host, path)]
    log_odds = evidence.log_odds(F.col("text"))
    probability = _logistic(log_odds + evidence.prior)
    rates = site_rates(
        docs.select(place[0].alias("host"), place[1].alias("path"), probability.alias("probability"))
    ).select(F.struct("*").alias("_site"))
    judged = docs.select(*(c for c in docs.columns if c != "quality"), log_odds.alias("_evidence"))
    site = F.col("_site")
    own = _logistic(F.col("_evidence") + evidence.prior)
    rate = (site.total - own + site.strength * site.host_rate) / (site.n - 1 + site.strength)
    rate = F.least(F.greatest(rate, F.lit(1e-4)), F.lit(1 - 1e-4))
    posterior = _logistic(F.col("_evidence") + F.log(rate / (1 - rate)))
    return (
        judged.join(rates, (site.host == place[0]) & (site.path == place[1]))
        .withColumn("_rate", rate)
        .withColumn("_posterior", posterior)
        .withColumn(
            "quality",
            F.struct(
                F.col("_evidence").alias("evidence"),
                F.col("_rate").alias("site_rate"),
                F.col("_posterior").alias("posterior"),
                (F.col("_posterior") >= threshold).alias("kept"),
            ),
        )
        .drop("_site", "_evidence", "_rate", "_posterior")
    )
