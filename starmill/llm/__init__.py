"""Preparing text corpora for language-model training: scans, filters, deduplication, mixing and sharding.

Operators take DataFrames, resolve the required columns by name and ignore the rest. Operators that return
input rows preserve the input columns unchanged. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
