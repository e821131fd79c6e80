"""Common interface for trained models: predict, save and load."""

from abc import ABC, abstractmethod
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, SparkSession

from hazecast.sources import files

PREDICTION = "prediction"


class Regressor(ABC):
    """A model bundled with its preprocessing, so it can predict from raw feature rows."""

    _kinds: ClassVar[dict[str, type["Regressor"]]] = {}

    def __init_subclass__(cls) -> None:
        Regressor._kinds[cls.__name__] = cls

    @abstractmethod
    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add the predicted AQI as ``output_col``; it is finite even when inputs are missing."""

    @abstractmethod
    def _store(self, spark: SparkSession, model_dir: str) -> dict[str, Any]:
        """Write large artifacts to ``model_dir`` and return the other, JSON-serializable state."""

    @classmethod
    @abstractmethod
    def _restore(
        cls, spark: SparkSession, model_dir: str, state: dict[str, Any]
    ) -> Self:
        """Rebuild the model from the artifacts and state produced by ``_store``."""

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a new directory, writing ``model.json`` last."""
        state = self._store(spark, model_dir)
        files.write_json(
            spark, f"{model_dir}/model.json", {"kind": type(self).__name__, **state}
        )

    @staticmethod
    def load(spark: SparkSession, model_dir: str) -> "Regressor":
        """Load a saved model of any ``Regressor`` subclass from ``model_dir``."""
        state = files.read_json(spark, f"{model_dir}/model.json")
        return Regressor._kinds[state.pop("kind")]._restore(spark, model_dir, state)
