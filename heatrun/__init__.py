"""Spark analytics for thermocouple logs from heating tests of coated and uncoated conductors."""

import sys

from pyspark import cloudpickle

# Pickle the few numpy kernels by value so this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
