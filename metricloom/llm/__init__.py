"""LLM training data preparation: cleaning, deduplication, filtering and tokenization.

Operators take and return DataFrames. `jobs` applies each operator to its input table. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
