"""Text corpus preparation for language model training: deduplication, filtering, mixing, sharding and archives.

The operators take and return DataFrames. ``queries`` applies each to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
