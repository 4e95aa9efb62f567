"""Curbline: a Spark pipeline for municipal parking data, from open-data portal to dashboard."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few functions that run in Python tasks by value, so this package does not need
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
