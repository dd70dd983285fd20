"""Operators that prepare text corpora for training language models.

Their Python functions travel to the executors by value, so that the package
needs to be installed only where the Spark driver runs.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
