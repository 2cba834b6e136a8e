"""Prepare text corpora for LLM training. The rest of the library does not depend on this package.

Operators take DataFrames with a `text` column and, for cross-row operations, an integer `doc_id`.
Unless documented otherwise, an operator treats null text as empty, returns one row per input row
(including duplicates), passes other columns through, overwrites columns that share a name with its
output columns, and returns an empty DataFrame for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
