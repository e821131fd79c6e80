"""Training, evaluation, persistence and inference for the next-day AQI forecasting models."""

from hazecast.models.regressor import Regressor

__all__ = [
    "Regressor",
]
