"""Catalog building, clustering and similarity search for video titles, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so executors need NumPy and Arrow installed but not reelkin itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
