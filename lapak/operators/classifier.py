"""A learned condition rater: a text classifier trained on rated catalog rows.

Features are the words of the case-folded title and description and their
runs of two and three, hashed; the model is a multinomial logistic regression
that keeps few of them (L1), as single phrases decide a rating. Training, scoring and evaluation all run as Spark ML
stages over the DataFrames, so the model is fitted on as many rows as the
catalog holds without collecting them.

Rows whose ``seq`` is a multiple of ``holdout_every`` are held out: they
never reach the fit and are scored for the accuracy report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
)
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak import RATINGS
from lapak.functions.text import casefold, clean


@dataclass
class ConditionModel:
    model: PipelineModel
    labels: list[str]
    accuracy: float
    majority_share: float


def _features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("text", casefold(F.concat_ws(" ", clean("title"), clean("description"))))


def _pipeline(num_features: int) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"(?U)[^\p{L}\p{N}]+", minTokenLength=1),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        NGram(n=3, inputCol="words", outputCol="trigrams"),
        SQLTransformer(statement="SELECT *, concat(words, bigrams, trigrams) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features, binary=True),
        StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc"),
        LogisticRegression(maxIter=40, regParam=0.01, elasticNetParam=1.0, family="multinomial"),
    ])


def train_condition_model(catalog: DataFrame, holdout_every: int = 5,
                          num_features: int = 1 << 17) -> tuple[ConditionModel, DataFrame]:
    """Fit on rated catalog rows outside the hold-out; return the model and the scored hold-out rows."""
    rated = catalog.select("seq", clean("link").alias("link"), "title", "description",
                           clean("condition_rating").alias("label_text"))
    # The features feed several fitting passes (indexers, IDF, each solver
    # iteration), so they are computed once and kept, spilling to disk if needed.
    feats = _features(rated).persist(StorageLevel.MEMORY_AND_DISK)
    held = F.pmod(F.col("seq"), F.lit(holdout_every)) == 0
    is_rated = F.col("label_text").isin(*RATINGS)
    train, test = feats.where(~held & is_rated), feats.where(held)
    model = _pipeline(num_features).fit(train)
    labels = model.stages[-2].labels
    # The pipeline wants a label that it knows, also for rows without one.
    scored = model.transform(test.withColumnRenamed("label_text", "stored").withColumn("label_text", F.lit(labels[0])))
    scored = scored.drop("label_text").withColumnRenamed("stored", "label_text")
    to_label = F.element_at(F.array(*[F.lit(x) for x in labels]), (F.col("prediction") + 1).cast("int"))
    scored = scored.withColumn("predicted", to_label)
    acc = scored.where(is_rated).agg(F.avg((F.col("predicted") == F.col("label_text")).cast("double"))).first()[0] or 0.0
    counts = train.groupBy("label_text").count()
    total = train.count()
    top = counts.orderBy(F.col("count").desc()).first()
    majority = (top["count"] / total) if total else 0.0
    scored = scored.select("seq", "link", "label_text", "predicted").persist(StorageLevel.MEMORY_AND_DISK)
    scored.count()
    feats.unpersist()
    return ConditionModel(model, labels, float(acc), float(majority)), scored


def rate_with_model(model: ConditionModel, rows: DataFrame) -> DataFrame:
    """``rows`` (link, title, description) with the model's condition_rating."""
    feats = _features(rows.withColumn("label_text", F.lit(model.labels[0])))
    scored = model.model.transform(feats)
    to_label = F.element_at(F.array(*[F.lit(x) for x in model.labels]), (F.col("prediction") + 1).cast("int"))
    return scored.select("link", to_label.alias("condition_rating"))
