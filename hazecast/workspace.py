"""Table and checkpoint locations under the jobs' output folder."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from hazecast.sources.rejects import REPORTED_AT
from hazecast.sources.table import Table


@dataclass(frozen=True)
class Workspace:
    """A catalog of the tables under one output folder. Tables are created on first write."""

    spark: SparkSession
    folder: str

    def table(self, name: str, **table_options: str | None) -> Table:
        """Return the named table, passing ``table_options`` through to ``Table``."""
        return Table(self.spark, f"{self.folder}/{name}", **table_options)

    @property
    def raw_history(self) -> Table:
        """Raw readings, one per station and timestamp."""
        return self.table("raw_history")

    @property
    def feature_store(self) -> Table:
        """Feature rows for training and inference. Existing rows are never overwritten."""
        return self.table("feature_store")

    @property
    def daily_summaries(self) -> Table:
        """Each day's contribution to a station's moving averages, derived from its stored rows."""
        return self.table("daily_summaries")

    @property
    def feature_backup(self) -> Table:
        """A CSV backup of the latest features for each station and timestamp."""
        return self.table("feature_backup", file_format="csv")

    @property
    def run_log(self) -> Table:
        """An audit log of what each run processed per station."""
        return self.table("run_log", time_column="executed_at")

    @property
    def model_registry(self) -> Table:
        """The current model for each model name, trained across all stations."""
        return self.table("model_registry")

    @property
    def station_models(self) -> Table:
        """The current linear model for each station and model name."""
        return self.table("station_models")

    @property
    def model_saves(self) -> Table:
        """The full history of streamed station models, including superseded versions."""
        return self.table("model_saves", time_column="trained_at")

    @property
    def forecasts(self) -> Table:
        """Forecasts from all runs."""
        return self.table("forecasts", time_column="generated_at")

    @property
    def answers(self) -> Table:
        """Responses to forecast requests."""
        return self.table("answers", time_column="requested_at")

    @property
    def refusals(self) -> Table:
        """Rejected forecast requests, with the reason."""
        return self.table("refusals", time_column="requested_at")

    @property
    def indexed_readings(self) -> Table:
        """The first streamed reading per station and timestamp, range-checked and with its AQI."""
        return self.table("indexed_readings")

    @property
    def combined_readings(self) -> Table:
        """Streamed air-quality and weather responses, merged into readings."""
        return self.table("combined_readings")

    @property
    def streamed_features(self) -> Table:
        """History features for every streamed reading."""
        return self.table("streamed_features")

    @property
    def dense_stations(self) -> Table:
        """Hot keys: stations with too many streamed readings for a single task."""
        return self.table("dense_stations")

    @property
    def carried_history(self) -> Table:
        """Each dense station's latest streamed rows, kept as state to compute its next features."""
        return self.table("carried_history", time_column=None)

    @property
    def current_air(self) -> Table:
        """Each station's latest AQI, category and alert flag."""
        return self.table("current_air", time_column=None)

    def rejects(self, source: str) -> Table:
        """Return a source's dead-letter table of rejected records, with reason and report time."""
        return self.table(f"rejects/{source}", time_column=REPORTED_AT)

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, alongside the tables that it writes."""
        return f"{self.folder}/streams/{stream_name}"
