"""tickweave: market price ingestion, cleaning, features and forecasting on Spark.

The library turns captured web pages, stored topic messages, JSON archive files and
price-API responses into typed quotes and daily bars, derives fluctuation and calendar
features, aligns related instruments in time, fits and compares models, and serves
forecasts in batch or from a stream.  Every function takes and returns Spark
DataFrames; nothing is collected to the driver except bounded model parameters.
"""

__all__ = ["session"]
