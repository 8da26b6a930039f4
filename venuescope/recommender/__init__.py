"""The factorisation model, its evaluation and the recommendations made with it.

What runs inside tasks is sent to the executors whole, so the package needn't be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
