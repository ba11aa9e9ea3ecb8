"""Reliability analytics for equipment fleets on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy helpers by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
