"""Queries without a SQL statement of their result: round trips, brute force
versions and held-out accuracy."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeshot.operators import latency_model


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_latency_model_is_no_worse_than_the_median_on_held_out_rows(spark, data_root, scale):
    sf = os.path.join(data_root, scale)
    pred = latency_model.fetch_latency_model(spark, sf)
    ex = latency_model.latency_examples(spark.read.parquet(f"{sf}/http_exchanges.parquet"))
    median = ex.where(F.col("exchange_id") % 5 != 0).agg(F.median("label")).first()[0]
    test = ex.where(F.col("exchange_id") % 5 == 0).join(pred, "exchange_id")
    r = test.agg(
        F.avg(F.abs(F.col("label") - F.col("predicted_ms"))).alias("model"),
        F.avg(F.abs(F.col("label") - F.lit(median))).alias("median"),
    ).first()
    assert pred.count() == ex.where(F.col("exchange_id") % 5 == 0).count()
    assert r.model <= r.median
