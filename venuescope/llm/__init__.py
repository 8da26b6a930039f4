"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame that
Spark partitions, shuffles and restarts. ``queries`` applies them to the
tables of a folder. Nothing else in the library depends on this package.

Functions of this package that run inside tasks are sent to the executors
whole, so the package needn't be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
