"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame of documents with a ``bigint`` column ``doc_id``
and a ``string`` column ``text``. Null text is treated as an empty string. Operators that add columns preserve
all rows, including duplicates, and all other columns. An existing column with the same name is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
