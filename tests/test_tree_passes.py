"""Tests for tree training passes over large datasets."""

from dataclasses import replace

import numpy as np
import pytest

from hazecast.models import binned_rows
from hazecast.models.dataset import TrainingSet, build_training_set
from tests import builders


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    return build_training_set(
        builders.stored_features(spark, builders.generate_hourly_rows({1: 200}))
    )


@pytest.mark.parametrize(
    ("rows", "passes", "tasks"), [(4e5, 1, 4), (4e5, 2, 2), (2e6, 2, 4)]
)
def test_short_concurrent_passes_split_available_cores(training, rows, passes, tasks):
    assert (
        binned_rows.get_tasks_per_pass(replace(training, train_rows=int(rows)), passes)
        == tasks
    )
