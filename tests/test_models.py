"""The robot classifier meets its bar on held-out days; scoring and the
other learned views produce sane output."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopflat.plans import models


def test_robot_classifier_auc_and_scoring(spark, tables_root, scratch):
    tables = os.path.join(tables_root, "sf0.01")
    path = os.path.join(scratch, "model")
    _, scored, auc = models.train_robot_model(spark, tables, model_path=path)
    assert auc >= 0.70
    probs = scored.agg(F.min("robot_probability"), F.max("robot_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    assert spark.read.json(path + "_evaluation").first()["auc"] == auc
    scores = models.robot_scoring(spark, tables, model_path=path)
    assert scores.where(F.col("robot_probability").between(0, 1)).count() == scores.count() > 0


def test_clusters_and_forecast(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    clusters = models.pcc_behaviour_clusters(spark, tables)
    assert clusters.select("pospcc").distinct().count() == clusters.count()
    forecast = models.search_volume_forecast(spark, tables)
    assert forecast.where(F.col("forecast_searches") < 0).count() == 0
