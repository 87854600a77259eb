"""Operators that prepare text corpora for training language models.

The functions that run inside Python workers are pickled by value, so
executors need numpy, pyarrow and xxhash but not this package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
