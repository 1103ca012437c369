"""Operators that turn a raw corpus into training data for language models.

Nothing else in citeflow imports this subpackage. The README.md in this directory describes the
operators, and ``jobs`` applies them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need citeflow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
