"""Test fitted preprocessing stages and model persistence."""

import math
import re

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import lit

from fitloom.models.encoders import Standardiser, StandardiserModel
from fitloom.models.preprocessing import AutoPreprocessor
from fitloom.plans.features import embedding_batch_predict
from fitloom.plans.news import news_title_embeddings
from tests.support import assert_rows_equal


def test_saved_pipeline_applies_fitted_parameters_to_new_rows(spark, tmp_path):
    columns = ["net.sum `x`", "kind", "count"]
    train_df = spark.createDataFrame(
        [("1,5", "b", 1), ("2,5", "a", 2), ("inf", None, 3)], columns
    )
    stages = [AutoPreprocessor(columns[:2]), Standardiser("count", "count")]
    Pipeline(stages=stages).fit(train_df).save(str(tmp_path / "model"))
    test_df = spark.createDataFrame(
        [("junk", "a", 1), ("9", "z", None), (None, "nan", 2)], columns
    )
    result_df = PipelineModel.load(str(tmp_path / "model")).transform(test_df)
    assert_rows_equal(
        result_df, [(2.0, 0.0, -math.sqrt(1.5)), (9.0, -1.0, None), (2.0, 2.0, 0.0)]
    )


def test_constant_column_standardises_to_zero(spark):
    constant_df = spark.range(3).select(lit(0.1).alias("x"))
    assert_rows_equal(
        Standardiser("x", "x").fit(constant_df).transform(constant_df), [(0.0,)] * 3
    )


def test_save_rejects_overwrite_and_load_rejects_untrusted_class(spark, tmp_path):
    model = StandardiserModel("x", "x", 0.0, 1.0)
    model.save(str(tmp_path / "model"))
    with pytest.raises(FileExistsError):
        model.save(str(tmp_path / "model"))
    # Simulate a tampered model with synthetic metadata.
    (tmp_path / "metadata").mkdir()
    (tmp_path / "metadata/part-00000").write_text(
        '{"class": "pathlib.Path", "fields": {}}'
    )
    with pytest.raises(ValueError, match="may not refer to"):
        StandardiserModel.load(str(tmp_path))
