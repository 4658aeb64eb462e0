"""Distributed forecasting of daily time series.

Each series is one row containing its keys, `start` date and `history`, an array of daily values.
Spark builds the series, expands them into folds and chains, predicts, and scores. Only model
fitting and random path sampling run in NumPy, on batches of rows within each task.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
