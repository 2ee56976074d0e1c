"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with an integer ``doc_id`` and a ``text`` column. ``queries`` applies each
operator to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
