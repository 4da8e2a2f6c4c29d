"""marketlake: multi-symbol market trade analytics on Spark.

Turns exchange trade files, a live trade feed and live capture bars into
OHLCV bars, technical indicators, return/seasonality/dependence/volatility
studies and next-close forecasts, keyed by symbol.  Every operator is a
``DataFrame -> DataFrame`` function; ``marketlake.plans.jobs`` wires them to
the stored tables.
"""

__all__ = ["session"]
