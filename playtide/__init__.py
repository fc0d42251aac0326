"""Collect, clean, summarise and forecast monthly player counts on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in Python workers by value, so executors need
# NumPy, pandas and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
