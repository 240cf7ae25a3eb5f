"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, null text is treated as empty, text is never truncated, and empty input
produces empty output. Extra columns may have any name: those that collide with an output column
are overwritten, and the rest are excluded from the operator's internal steps.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
