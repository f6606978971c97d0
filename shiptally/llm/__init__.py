"""Preparing text corpora for language-model training: filter, deduplicate, redact, score, pack.

Each operator takes DataFrames and returns one; `shiptally.llm.jobs` applies them to a directory of
tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
