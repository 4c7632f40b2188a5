"""Operators that turn a raw corpus into training data for language models.

Executor-side code is pickled by value, so executors need NumPy, pandas, PyArrow, xxhash and
tokenizers, but not this package. That code must not import project modules outside this subpackage.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
