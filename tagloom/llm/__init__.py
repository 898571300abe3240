"""Preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame, and
a thin function of (spark, folder) that applies it to a whole table.

Functions that run inside tasks are sent to the executors with the task, so
the executors need numpy, pyarrow, regex and xxhash, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
