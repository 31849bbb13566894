"""Operators that prepare text corpora for training language models.

Document operators read the columns ``doc_id`` and ``text``. They return either their own output schema
or the input rows unchanged, so other column names cannot collide. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
