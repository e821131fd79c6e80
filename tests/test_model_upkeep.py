"""Tests for model registry state after retraining, tuning and edge-case inputs."""

import pytest
from hazecast.models.dataset import build_training_set
from hazecast.schema import UnusableDataError
from tests.builders import column, frame


def test_training_set_without_timestamps_uses_order_column_and_seeded_split(spark):
    source_df = spark.range(400).selectExpr(
        "id % 2 station_id", "-id line", "double(id) aqi", "1D o3"
    )
    baseline, repartitioned, reseeded = (
        frame(build_training_set(df, order_column="line", seed=seed).rows, "line")
        for df, seed in ((source_df, 1), (source_df.repartition(3), 1), (source_df, 2))
    )
    assert list(baseline.target_aqi) == list(baseline.aqi - 48) and len(baseline) == 352
    assert baseline.equals(repartitioned) and not baseline.split.equals(reseeded.split)
    with pytest.raises(UnusableDataError, match="doc_id"):
        build_training_set(source_df)
