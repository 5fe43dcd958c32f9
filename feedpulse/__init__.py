"""Product analytics on Spark for an app with a news feed and a messenger."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that executors can run its UDFs without installing it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
