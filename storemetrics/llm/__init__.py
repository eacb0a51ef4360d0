"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame of documents with `doc_id` and `text` columns; some also read `lang` or `source`. Unless
documented otherwise, an operator ignores all other columns regardless of name, treats null text as empty,
returns one row per input row (including duplicates and null IDs), and returns an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
