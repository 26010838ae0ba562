"""Operators that turn raw pages and documents into training data for language models.

Documents have an integer `doc_id` and a `text` column. Null text is always treated as empty.
Operators named `with_...` return one row per input row and preserve all columns, overwriting any
that share a name with an output column. Those named `drop_...` filter rows without modifying them.
Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
