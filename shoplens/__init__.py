"""Retail and inventory analytics as Spark DataFrame jobs.

The package is layered:

* ``sources``   – declared schemas, table loading, SQL over registered views, sinks.
* ``functions`` – column expressions shared by the operators (case-insensitive
  matching, calendar buckets, safe ratios, sales measures) and the numeric
  ARIMA kernel used inside tasks.
* ``operators`` – DataFrame-to-DataFrame operators: facts, filters, reports,
  classification, forecasting, profiling, approximations and text rules.
* ``plans``     – ready jobs of ``(spark, root)`` that read the retail tables
  under ``root`` and run one report end to end.
* ``streaming`` – Structured Streaming jobs over order-line exports.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python workers (grouped forecasts, bucket lookups)
# are shipped by value, so executors do not need this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
