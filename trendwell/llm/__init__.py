"""Operators for preparing text corpora: archives, scans, de-duplication, mixing, counting.

Functions that run inside Python workers are shipped by value, so executors need
numpy, pandas and the named tokenizer library, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
