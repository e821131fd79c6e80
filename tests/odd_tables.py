"""Edge-case rows for a small data folder. All data, including the malformed text, is synthetic."""

from datetime import timedelta

from pyspark.sql import DataFrame

from hazecast import schema
from tests import builders
from tests.builders import INF, NAN, hour


def _build_edge_case_series() -> list[dict]:
    """Build station readings that cover time series edge cases.

    Includes a long series with duplicate timestamps and invalid values, a constant series, a
    series with no AQI values and a single-row series.
    """
    rows = builders.generate_hourly_rows({1: 260, 2: 40}, seed=3)
    rows += [{**row, "pm25": 500.0, "aqi": 150.0} for row in rows[5:60:6]]
    edge_cases = [
        {"pm25": NAN, "pm10": INF, "o3": -INF, "aqi": NAN, "wind_direction": -10.0},
        {"pm25": 12.05, "pm10": 54.5, "co": 4.45, "aqi": 0.0, "wind_direction": 337.5},
        {"pm25": -999.0, "pressure": -999.0, "aqi": -4.0, "wind_direction": 405.0},
        {
            "pm10": -1e-6,
            "humidity": -1e-6,
            "temperature": 0.0,
            "aqi": 50.5,
            "pm25": 9.0,
        },
    ]
    rows += [
        {"station_id": 1, "ts": hour(n + 0.25), **values}
        for n, values in enumerate(edge_cases)
    ]
    rows += [{"station_id": 1, "ts": hour(3) + timedelta(microseconds=1), "aqi": 201.0}]
    rows += [{"station_id": station, "ts": None, "pm25": 5.0} for station in (1, 1, 6)]
    rows += [
        {"station_id": 3, "ts": hour(n), "aqi": 77.0, "pm25": 8.0} for n in range(30)
    ]
    rows += [{"station_id": 4, "ts": hour(n), "pm25": 40.0 + n} for n in range(3)]
    rows += [{"station_id": 5, "ts": hour(0), "aqi": 250.5, "pm25": 300.0}]
    names = [
        ' Padded, "quoted" ',
        "Two\nlines\r\nand\rmore",
        "",
        None,
        "霧谷 ø",
        "#\\N",
    ]
    return [
        {**row, "source": names[n % 5], "city": names[n % 6]}
        for n, row in enumerate(rows)
    ]
