"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame with its required columns, usually ``doc_id`` and ``text``, and
ignores the rest. Functions named ``drop_...`` return input rows with all columns preserved.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
