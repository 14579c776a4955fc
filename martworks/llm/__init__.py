"""Operators that turn raw text into training data for language models.

Row-wise operators return their input with result columns added, overwriting any with the same
names. Operators that compare rows return a DataFrame keyed by row ID. `queries` applies each
operator to a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
