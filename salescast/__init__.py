"""Spark-native sales analytics and forecasting.

The package turns raw retail sales lines into a gap-free daily series with
calendar, lag and rolling-mean features, fits a standardized ridge regression
of daily revenue and an L2 logistic classifier of day-over-day growth,
forecasts future days and publishes the results as tables and saved models.

Layout:

* ``functions``  column expressions: time parsing, measure coercion, money.
* ``sources``    scans and sinks: Parquet, CSV, workbooks, results, models.
* ``operators``  ``DataFrame -> DataFrame`` steps: cleaning, daily series,
  features, reports, sketches, models and forecasts.
* ``plans``      the named jobs: each reads the tables of a folder and
  composes operators into one result.
* ``streaming``  Structured Streaming versions of ingestion and daily totals.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run on executors (grouped pandas functions, the
# workbook reader) are shipped with their code, so executors need not have
# this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
