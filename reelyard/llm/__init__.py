"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Neither needs to be unique or
non-null: every row is treated as a separate document. Unless documented otherwise, operators pass all other columns
through, and output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
