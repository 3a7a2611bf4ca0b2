"""Rank a social network's most popular authors and cluster them by topic with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
