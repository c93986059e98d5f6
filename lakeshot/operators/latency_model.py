"""A model of page fetch time, to predict the cost of a load before running it.

Examples are successful data pages of the request log (one row per exchange
id); the target is the elapsed milliseconds.  Latencies have long tails, so
the model is a linear regression with Huber loss (robust to outliers) on the
rows a page returned and the page size asked.  Table identity and the hour of
day are kept in the examples, but with few pages per table they overfit, so
they are not used as features.  Training is distributed by Spark ML; held-out
rows (exchange id divisible by five) measure the quality.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshot.operators.requests import unique_exchanges
from lakeshot.sources.tables import load

FEATURES = ("n_records", "param_top")


def latency_examples(exchanges: DataFrame) -> DataFrame:
    pages = unique_exchanges(exchanges.where((F.col("request_kind") == "page") & (F.col("status_code") == 200)))
    return pages.select(
        "exchange_id",
        "source_table",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("param_top", "n_records", "body_bytes")],
        F.hour(F.col("requested_at")).cast("double").alias("hour"),
        F.col("elapsed_ms").cast("double").alias("label"),
    )


def latency_pipeline(max_iter: int = 200) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LinearRegression(loss="huber", maxIter=max_iter),
        ]
    )


def fit_latency_model(examples: DataFrame) -> PipelineModel:
    return latency_pipeline().fit(examples)


def beats_median(examples: DataFrame) -> bool:
    """Whether a model fitted on some of the examples predicts the rest (exchange id
    one above a multiple of five) better than the median of those it was fitted on."""
    rest = (F.col("exchange_id") % 5) == 1
    fitted = examples.where(~rest)
    median = fitted.agg(F.median("label")).first()[0]
    if median is None:
        return False
    error = lambda guess: F.avg(F.abs(F.col("label") - guess))
    model, plain = fit_latency_model(fitted).transform(examples.where(rest)).agg(error(F.col("prediction")), error(F.lit(median))).first()
    return model is not None and model < plain


def fetch_latency_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on exchange ids not divisible by five; predict the others.

    Where the log is too small for the model to beat the median on part of the
    training rows, the training median is predicted."""
    ex = latency_examples(load(spark, base_dir, "http_exchanges"))
    held_out = (F.col("exchange_id") % 5) == 0
    train, asked = ex.where(~held_out), ex.where(held_out)
    if beats_median(train):
        scored = fit_latency_model(train).transform(asked)
    else:
        scored = asked.withColumn("prediction", F.lit(train.agg(F.median("label")).first()[0]))
    return scored.select("exchange_id", F.col("prediction").cast("double").alias("predicted_ms"))
