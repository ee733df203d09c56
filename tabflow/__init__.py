"""Data preparation, gradient-boosted tree training and binary classification on Apache Spark."""

import sys

from pyspark import cloudpickle

from tabflow.schema import FeatureSpec

__all__ = ["FeatureSpec"]

# Pickle the few helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
