"""The forest: its draws, its splits and its saved form."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskframe.operators import training


def test_trees_draw_few_rows_each_but_from_the_whole_table(spark, tmp_path):
    table = spark.range(6000).select((F.col("id") % 1000).cast("double").alias("a"), F.rand(5).alias("b"), (F.col("id") % 1000 >= 700).cast("int").alias("y"))
    scaler = training.fitted_scaler(table, ["a", "b"])
    model = training.forest_pipeline(scaler, trees=40, features=["a", "b"], label="y", tree_rows=300).fit(table)
    nodes = model.stages[-1].table()
    drawn = nodes.groupby("tree")["rows"].first()
    assert len(drawn) == 40 and drawn.between(200, 400).all() and drawn.nunique() > 5
    model.write().save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model"))
    scores, loaded = (training.probability_of_one(m.transform(table)).select("a", "y", "prediction", "risk_probability").collect() for m in (model, again))
    assert sorted(scores) == sorted(loaded)
    assert sum(r.y == r.prediction for r in scores) > 5900
    shares = dict(training.importances(model, ["a", "b"]))
    assert shares["a"] > 0.8 and sum(shares.values()) == pytest.approx(1)
