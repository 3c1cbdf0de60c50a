"""What the lowest fare of a search should be, learned from requests alone.

A robust linear regression on the logarithm of the fare: currency, airports, booking
channel, trip type, days until departure, length of stay and passengers. Responses whose
real fare lies far from the expected one are unusually dear or mispriced.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflat.functions.dates import days_between
from shopflat.plans.extract import PARTITION_COLUMNS
from shopflat.plans.fares import lowest_fares, priced_records
from shopflat.plans.models import split_by_day
from shopflat.session import ensure_checkpoint_dir, run_dir
from shopflat.sources.tables import read_shop_records

NAMED_FEATURES = ["market_currency", "origairportcd", "destairportcd", "channel"]
NUMERIC_FEATURES = ["is_return", "log_lead", "log_stay", "log_passengers"]


def fare_features(priced: DataFrame) -> DataFrame:
    """One row per valid record and currency with ``lowest_fare`` and the features. These
    come from the request and the currency only, so equal requests get equal values."""

    def log_days(late: str, early: str):
        days = F.coalesce(days_between(F.col(late), F.col(early)), F.lit(0))
        return F.log1p(F.greatest(days, F.lit(0)).cast("double"))

    rows = lowest_fares(
        priced, log_days("out_dep_ts", "shop_ts").alias("log_lead"),
        log_days("in_dep_ts", "out_dep_ts").alias("log_stay"),
        F.coalesce("request.posbookingchannel", F.lit("")).alias("channel"))
    return rows.select(
        "shopid", *PARTITION_COLUMNS, "currencycode", "lowest_fare", "log_lead", "log_stay",
        "origairportcd", "destairportcd", "channel",
        # Currencies may price returns differently.
        F.concat_ws("/", "currencycode", F.col("round_trip").cast("string"))
        .alias("market_currency"),
        F.col("round_trip").cast("double").alias("is_return"),
        F.log1p(F.greatest("totalpaxcount", F.lit(0)).cast("double")).alias("log_passengers"),
        F.log("lowest_fare").alias("log_fare"))


def fare_pipeline() -> Pipeline:
    """Huber loss, so that a few absurd fares don't pull the expectation."""
    indexed = [f"{name}_index" for name in NAMED_FEATURES]
    coded = [f"{name}_code" for name in NAMED_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=NAMED_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=coded, handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + coded, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_fare", loss="huber",
                         regParam=1.0, maxIter=100)])


def with_expected_fare(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``expected_fare`` to rows of :func:`fare_features`."""
    return model.transform(rows).withColumn("expected_fare", F.exp("prediction"))


def fare_errors(scored: DataFrame, train: DataFrame) -> DataFrame:
    """One row: the mean of \\|ln(expected / real fare)\\| over currencies that occur in
    training, and the same with the currency's median training fare as expectation."""
    medians = train.groupBy("currencycode").agg(
        F.percentile_approx("log_fare", 0.5, 10_000).alias("median"))
    return scored.join(F.broadcast(medians), "currencycode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.log("expected_fare") - F.col("log_fare"))).alias("model_error"),
        F.avg(F.abs(F.col("median") - F.col("log_fare"))).alias("median_error"))


def train_fare_model(spark: SparkSession, tables_dir: str,
                     model_path: str | None = None) -> tuple[DataFrame, str]:
    """Learn from all but the last two partition days and judge the model on those two.

    Saves the model to ``model_path`` (by default a new folder under the shared folder),
    for :func:`with_expected_fare`, and its :func:`fare_errors` as JSON to
    ``<model_path>_evaluation``. Returns the scored rows of the two days and the path.
    Without fares on earlier days there is nothing to learn: no model is saved, and
    ``expected_fare`` is null."""
    ensure_checkpoint_dir(spark)
    rows = fare_features(priced_records(spark, tables_dir)).checkpoint()
    train, held_out = split_by_day(rows, read_shop_records(spark, tables_dir))
    model_path = model_path or os.path.join(run_dir(spark, "fare-model"), "model")
    if train.isEmpty():
        return held_out.withColumn("expected_fare", F.lit(None).cast("double")), model_path
    model = fare_pipeline().fit(train)
    model.write().save(model_path)
    scored = with_expected_fare(model, held_out)
    fare_errors(scored, train).coalesce(1).write.mode("errorifexists") \
        .json(model_path.rstrip("/") + "_evaluation")
    return scored, model_path


def expected_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest fares of the last two partition days beside the fares to be expected."""
    scored, _ = train_fare_model(spark, tables_dir)
    return scored.select("shopid", *PARTITION_COLUMNS, "currencycode", "lowest_fare",
                         "expected_fare")
