"""Spark jobs that clean, warehouse and mine the issue reports of a campus service."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value with the task closures, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
