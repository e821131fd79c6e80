"""Tests for user-supplied band lookups, checked against a linear scan. The scales are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from hazecast.operators import band_lookup
from hazecast.operators.band_lookup import look_up_bands
from hazecast.session import create_local_df
from tests.builders import NAN, column

SAMPLES_SCHEMA = "sample_id long, pollutant string, concentration double"


def build_bands(spark, lows: np.ndarray, highs: np.ndarray):
    columns = {"band_id": np.arange(len(lows)), "conc_low": lows, "conc_high": highs}
    bands = spark.createDataFrame(pa.table(columns))
    return bands.selectExpr(
        "*", "'nh3' AS pollutant", "0 AS index_low", "100 AS index_high"
    )


def find_first_band(lows: np.ndarray, highs: np.ndarray, concentration: float) -> tuple:
    in_band = (lows <= concentration) & (concentration <= highs)
    if not in_band.any():
        return None, 500 if concentration > highs[-1] else None
    low, high = lows[band_id := int(in_band.argmax())], highs[band_id]
    return band_id, (
        round(100 / (high - low) * (concentration - low)) if high > low else 0
    )


@pytest.mark.parametrize("count", [1, 40, 200_000])
def test_returns_first_match_among_overlapping_bands(spark, count):
    rng = np.random.default_rng(count)
    lows = rng.integers(5, 4 * count + 6, count) / 2
    # Band widths range from negative to most of the scale, and later bands tend to be wider.
    highs = lows + np.floor((np.arange(count) + 2.0) ** rng.random(count) ** 3) / 2 - 1
    concentrations = [
        *rng.choice(np.r_[lows, highs], 300),
        *rng.random(700) * (3 * count + 6),
        0.0,
    ]
    samples = create_local_df(
        spark,
        [(n, "NH3", value) for n, value in enumerate(concentrations)],
        SAMPLES_SCHEMA,
    )
    results = sorted(look_up_bands(samples, build_bands(spark, lows, highs)).collect())
    assert [row[1:] for row in results] == [
        find_first_band(lows, highs, value) for value in concentrations
    ]


def test_handles_skewed_and_invalid_samples_without_broadcast(
    spark, segmented, monkeypatch
):
    def look_up_spy(rows, nodes, keys):
        assert rows.where("pollutant IS NULL OR node IS NULL").isEmpty()
        assert nodes.where(f"size(entries) > {band_lookup.FAN_OUT}").isEmpty()
        return original_look_up(rows, nodes, keys)

    original_look_up = band_lookup.look_up
    monkeypatch.setattr(band_lookup, "look_up", look_up_spy)
    monkeypatch.setattr(band_lookup, "MAX_BROADCAST_ENTRIES", 0)
    cases = [
        ("nh3", 70.5),
        (None, 70.5),
        ("radon", 70.5),
        ("nh3", NAN),
        ("nh3", -1),
        ("nh3", None),
    ]
    samples = create_local_df(
        spark, [(n, *case) for n, case in enumerate(cases * 30)], SAMPLES_SCHEMA
    )
    result = look_up_bands(
        samples, build_bands(spark, np.arange(100.0), np.arange(100.0) + 2)
    )
    assert column(result, "band_id", "sample_id") == [69, *[None] * 5] * 30
