"""Vessel traffic analytics on Apache Spark: from landed AIS files to daily products."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few functions that run in Python workers by value, so executors need
# numpy, pandas and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
