"""Default prediction models and model selection experiments."""

import sys

from pyspark import cloudpickle

# Pickle the tree training and inference code by value, so executors do not need this package installed.
# For this to work, that code must not reference the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
