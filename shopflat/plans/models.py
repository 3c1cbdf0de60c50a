"""Learned views of the search log: a robot-traffic classifier, agency
behaviour clusters and a next-day search volume forecast.

All three use Spark ML estimators on features built with DataFrame
expressions, so training and scoring run distributed over the log.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflat.functions.dates import days_between, epoch_millis_to_instant, signed_long
from shopflat.operators.summary import passenger_count_column, summary_columns
from shopflat.plans.extract import PARTITION_COLUMNS, classified_records
from shopflat.session import ensure_checkpoint_dir, run_dir
from shopflat.sources.tables import read_robotic_shopping, read_shop_records

NUMERIC_FEATURES = ["pax", "itineraries", "round_trip", "search_hour", "lead_days",
                    "single_pax"]


def robot_features(classified: DataFrame) -> DataFrame:
    """Request-summary rows of valid records with model features taken only
    from the record itself (never its id or verdicts)."""
    valid = classified.where(F.col("reject_reason").isNull())
    request_ts = epoch_millis_to_instant(F.col("rqsystimestamp"))
    pax = passenger_count_column(F.col("request.passenger"))
    return valid.select(
        *summary_columns(), *PARTITION_COLUMNS,
        F.coalesce(F.col("request.posbookingchannel"), F.lit("")).alias("channel"),
        pax.cast("double").alias("pax"),
        F.size("responseitineraries").cast("double").alias("itineraries"),
        F.col("is_round_trip").cast("double").alias("round_trip"),
        F.coalesce(F.hour(request_ts), F.lit(-1)).cast("double")
        .alias("search_hour"),
        F.coalesce(days_between(F.col("out_dep_ts"), F.col("shop_ts")), F.lit(-1))
        .cast("double").alias("lead_days"),
        (pax == 1).cast("double").alias("single_pax"),
    )


def robot_labels(verdicts: DataFrame) -> DataFrame:
    """Shop ids whose verdicts are exactly 'Y' or 'N' but not both: label 1 or 0."""
    known = verdicts.where(F.col("shopid").isNotNull()
                           & F.col("roboticshopindicator").isin("Y", "N"))
    per = known.groupBy("shopid").agg(
        F.max((F.col("roboticshopindicator") == "Y").cast("int")).alias("any_y"),
        F.min((F.col("roboticshopindicator") == "Y").cast("int")).alias("all_y"))
    return per.where(F.col("any_y") == F.col("all_y")).select("shopid",
                                                              F.col("any_y").alias("label"))


def robot_pipeline() -> Pipeline:
    """Channel one-hot plus numeric features into a regularised logistic
    regression (distributed L-BFGS)."""
    indexer = StringIndexer(inputCol="channel", outputCol="channel_idx", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["channel_idx"], outputCols=["channel_vec"],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + ["channel_vec"],
                                outputCol="features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                               regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def evaluation_days(rows: DataFrame, last: int = 2) -> DataFrame:
    """The last ``last`` partition days present (a handful of rows)."""
    days = rows.select(*PARTITION_COLUMNS).distinct()
    rank = F.dense_rank().over(Window.orderBy(*[F.col(c).desc() for c in PARTITION_COLUMNS]))
    return days.withColumn("_r", rank).where(F.col("_r") <= last).drop("_r")


def split_by_day(rows: DataFrame, shops: DataFrame, last: int = 2) -> tuple[DataFrame, DataFrame]:
    """``rows`` of all but the ``last`` partition days of the log, and of those days."""
    held_out = F.broadcast(evaluation_days(shops, last))
    keys = list(PARTITION_COLUMNS)
    return rows.join(held_out, keys, "left_anti"), rows.join(held_out, keys, "left_semi")


def train_robot_model(spark: SparkSession, tables_dir: str,
                      model_path: str | None = None) -> tuple[PipelineModel, DataFrame, float]:
    """Train on all but the last two partition days and evaluate on those two.

    Returns the model, the scored evaluation rows and their ROC AUC (NaN when
    only one label occurs there). The model is saved to ``model_path`` (a new
    folder under the shared folder by default) for later scoring.
    """
    shops = read_shop_records(spark, tables_dir)
    features = robot_features(classified_records(shops))
    # Fitting reads the rows many times: the features are kept, not the log reread.
    ensure_checkpoint_dir(spark)
    labelled = features.join(robot_labels(read_robotic_shopping(spark, tables_dir)), "shopid") \
        .checkpoint()
    train, held_out = split_by_day(labelled, shops)
    model = robot_pipeline().fit(train)
    model_path = model_path or os.path.join(run_dir(spark, "robot-model"), "model")
    model.write().save(model_path)
    scored = score(model, held_out)
    labels = held_out.select("label").distinct().count()
    auc = (BinaryClassificationEvaluator(rawPredictionCol="robot_probability", labelCol="label")
           .evaluate(scored) if labels == 2 else float("nan"))
    # The evaluation is reported beside the model it describes.
    spark.createDataFrame([(float(auc), labels)], "auc double, labels_present int") \
        .coalesce(1).write.mode("errorifexists").json(model_path.rstrip("/") + "_evaluation")
    return model, scored, auc


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``robot_probability``, the model's probability of a robot verdict."""
    return model.transform(rows).withColumn(
        "robot_probability", vector_to_array("probability")[1])


def robot_classifier_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation rows (last two partition days) with label and probability."""
    _, scored, _ = train_robot_model(spark, tables_dir)
    return scored.select("shopid", *PARTITION_COLUMNS, F.col("label").cast("int"),
                         "robot_probability")


def robot_scoring(spark: SparkSession, tables_dir: str,
                  model_path: str | None = None) -> DataFrame:
    """Valid searches with no verdict row at all, scored by the model saved at
    ``model_path`` by :func:`train_robot_model`, or by one trained and evaluated
    the same way now."""
    if model_path:
        model = PipelineModel.load(model_path)
    else:
        model, _, _ = train_robot_model(spark, tables_dir)
    shops = read_shop_records(spark, tables_dir)
    features = robot_features(classified_records(shops))
    with_verdict = read_robotic_shopping(spark, tables_dir).where(
        F.col("shopid").isNotNull()).select("shopid").distinct()
    unverified = features.join(with_verdict, "shopid", "left_anti")
    return score(model, unverified).select("shopid", *PARTITION_COLUMNS, "robot_probability")


# --- agency behaviour ---------------------------------------------------------

def pcc_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agency code: searches per day, share of searches in each of four
    six-hour blocks of the day, mean offers returned and mean passengers."""
    shops = read_shop_records(spark, tables_dir)
    hour = F.pmod(F.floor(F.unix_millis(epoch_millis_to_instant(F.col("rqsystimestamp")))
                          / 3_600_000), 24)
    rows = shops.where(F.col("request.pospcc").isNotNull()).select(
        F.col("request.pospcc").alias("pospcc"), *PARTITION_COLUMNS,
        F.coalesce(F.size("responseitineraries"), F.lit(0)).alias("offers"),
        passenger_count_column(F.col("request.passenger")).alias("pax"),
        F.floor(hour / 6).alias("block"))
    blocks = [F.avg((F.col("block") == b).cast("double")).alias(f"block_{b}") for b in range(4)]
    return rows.groupBy("pospcc").agg(
        (F.count(F.lit(1)) / F.count_distinct(*PARTITION_COLUMNS)).alias("searches_per_day"),
        *blocks, F.avg("offers").alias("avg_offers"), F.avg("pax").alias("avg_passengers"))


def pcc_behaviour_clusters(spark: SparkSession, tables_dir: str, k: int = 4,
                           seed: int = 11) -> DataFrame:
    """K-means clusters of agency profiles (standardised features); robot-like
    agencies gather in clusters with high volume, flat hour profiles and
    single-passenger searches."""
    profiles = pcc_profiles(spark, tables_dir)
    cols = ["searches_per_day", "block_0", "block_1", "block_2", "block_3", "avg_offers",
            "avg_passengers"]
    assembled = VectorAssembler(inputCols=cols, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembled, scaler, kmeans]).fit(profiles.na.fill(0.0))
    return model.transform(profiles.na.fill(0.0)).select("pospcc", "cluster", *cols)


# --- volume forecast ----------------------------------------------------------

def search_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next day's searches per booking channel and UTC hour: the mean of that
    hour's counts over the logged partition days (zero for days without any),
    dated the day after the last partition day."""
    shops = read_shop_records(spark, tables_dir)
    # UTC hour of the search instant, independent of the session time zone.
    millis = signed_long(F.col("request.systemtimestamp"))
    hour = F.pmod(F.floor(millis / 3_600_000), 24)
    # Times far from the partition day (zero, seconds for milliseconds) are junk.
    day = F.unix_date(F.make_date(*(F.col(c).cast("int") for c in PARTITION_COLUMNS)))
    near = F.abs(F.floor(millis / 86_400_000) - day) <= 31
    counted = (shops.where(hour.isNotNull() & near)
               .groupBy(F.col("request.posbookingchannel").alias("posbookingchannel"),
                        hour.alias("hour"), *PARTITION_COLUMNS)
               .agg(F.count(F.lit(1)).alias("searches")))
    days = shops.select(*PARTITION_COLUMNS).distinct()
    stats = days.agg(F.count(F.lit(1)).alias("n_days"),
                     F.max(F.make_date(F.col("year").cast("int"), F.col("month").cast("int"),
                                       F.col("day").cast("int"))).alias("last_day")).first()
    n_days, last_day = stats["n_days"] or 1, stats["last_day"]
    next_midnight = F.unix_date(F.date_add(F.lit(last_day), 1)).cast("long") * 86400
    per_hour = counted.groupBy("posbookingchannel", "hour").agg(
        F.sum("searches").alias("total"))
    return per_hour.select(
        "posbookingchannel",
        F.timestamp_seconds(next_midnight + F.col("hour") * 3600).alias("forecast_hour"),
        (F.col("total") / F.lit(n_days)).alias("forecast_searches"))
