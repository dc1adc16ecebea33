"""Text preprocessing for language model training: scoring, filtering, deduplication, mixing and formatting.

Operators take and return DataFrames. Documents have `doc_id` and `text` columns; null text is treated as empty.
Operators that add columns overwrite existing columns of the same name and pass the others through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, PyArrow, xxhash and zstandard but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
