"""Operators that prepare text for training language models.

Each module holds one operator as a function from DataFrame to DataFrame, and
the job that applies it to the ``documents`` table.  Functions that run inside
Python workers are pickled by value, so workers need the installed libraries
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
