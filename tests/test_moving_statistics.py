"""Compare vectorised EMA and rolling statistics with row-by-row references across batch sizes."""

import statistics

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.operators.ema import MISSING_RUN, EmaSpec, compute_ema_batches
from hazecast.operators.trailing import RollingStat, compute_rolling_batches
from tests.builders import assert_close

values = st.none() | st.floats(-1000, 1000).map(lambda value: round(value, 1))
series_strategy = st.lists(
    st.lists(values, min_size=1, max_size=40), min_size=1, max_size=4
)
examples = settings(deadline=None, database=None)


def to_record_batches(series: list[list], size: int) -> list[pa.RecordBatch]:
    rows = [{"key": key, "x": x} for key, group in enumerate(series) for x in group]
    column_types = {
        "key": pa.int64(),
        "x": pa.float64(),
        "y": pa.float64(),
        MISSING_RUN: pa.int64(),
    }
    return pa.Table.from_pylist(rows, pa.schema(column_types)).to_batches(size)


def compute_batched_ema(series: list[list], span: int, size: int) -> list:
    batches = compute_ema_batches(
        to_record_batches(series, size), ["key"], EmaSpec("x", {"y": span})
    )
    return pa.Table.from_batches(batches)["y"].to_pylist()


def trailing(series: list[list], statistic: str, window_size: int, size: int) -> list:
    batches = compute_rolling_batches(
        to_record_batches(series, size),
        ["key"],
        {"z": RollingStat("x", statistic, window_size)},
    )
    return pa.Table.from_batches(batches)["z"].to_pylist()


def reference_ema(series: list, span: int) -> list:
    alpha = 2 / (span + 1)
    ema = None
    weight = 1.0
    result = []
    for value in series:
        weight *= 1 - alpha
        if value is not None:
            is_first = ema is None
            ema = (
                value if is_first else (weight * ema + alpha * value) / (weight + alpha)
            )
            weight = 1.0
        result.append(ema)
    return result


@examples
@given(series_strategy, st.integers(1, 30), st.integers(1, 50))
def test_ema_matches_reference(series, span, size):
    expected = [ema for group in series for ema in reference_ema(group, span)]
    assert_close(compute_batched_ema(series, span, size), expected)


@examples
@given(series_strategy, st.integers(1, 48), st.integers(1, 50))
def test_rolling_statistics_match_reference(series, window_size, size):
    windows = [
        [value for value in group[max(end - window_size, 0) : end] if value is not None]
        for group in series
        for end in range(1, len(group) + 1)
    ]
    reference_fns = {
        "mean": statistics.mean,
        "std": statistics.stdev,
        "max": max,
        "min": min,
    }
    for name, reference_fn in reference_fns.items():
        min_periods = 2 if name == "std" else 1
        expected = [
            reference_fn(window) if len(window) >= min_periods else None
            for window in windows
        ]
        assert_close(trailing(series, name, window_size, size), expected)


def test_null_values_decay_previous_ema_weight():
    actual = compute_batched_ema([[None, 10, 20, None, 30]], span=6, size=10)
    assert_close(actual, [None, 10, 12.857143, 12.857143, 19.010989], 1e-6)


def test_constant_series_has_no_rounding_error():
    series = [[1013.3, None, 1013.3] * 30]
    assert (
        set(compute_batched_ema(series, 24, 7))
        == set(trailing(series, "mean", 48, 7))
        == {1013.3}
    )
    assert set(trailing(series, "std", 48, 7)) == {None, 0.0}
