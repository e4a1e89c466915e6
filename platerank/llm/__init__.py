"""Operators that prepare a text corpus for language model training.

They read ``documents`` (``doc_id``, ``text`` and any other columns). Unless documented otherwise,
null text is treated as empty, ids may be null or duplicated, each input row produces one output
row, extra columns may have any name, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors can run tasks without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
