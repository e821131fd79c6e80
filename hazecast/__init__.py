"""Air-quality analytics and forecasting for many monitoring stations, on Apache Spark."""

__version__ = "0.1.0"
