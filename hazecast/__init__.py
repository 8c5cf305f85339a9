"""Hourly air-quality features, models and forecasts for any number of cities, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy kernels by value so that this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
