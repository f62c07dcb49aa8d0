"""Spark jobs that prepare, score, evaluate and compress machine-learning data."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value with the task functions, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
