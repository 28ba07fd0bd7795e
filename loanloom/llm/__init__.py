"""LLM training data preparation: filtering, deduplication, privacy, source mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle the functions that run in Python workers by value, so executors do not need this package installed.
# Those functions and their classes must therefore not reference the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
