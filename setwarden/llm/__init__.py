"""Operators that prepare text for training language models: filtering, deduplication and packing.

Every operator takes DataFrames and returns a DataFrame. Operators that annotate rows preserve all
other columns; an input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
