"""E-commerce event analytics on Spark DataFrames and Structured Streaming.

Functions that run inside Python workers (pandas folds, streaming state) are
pickled by value rather than by reference, so executors can run them
without having this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
