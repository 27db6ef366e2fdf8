"""Operators that prepare text corpora for language-model training.

Functions that run in Python workers are pickled by value, so the workers need
NumPy, pandas, PyArrow and zstandard, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
