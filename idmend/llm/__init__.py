"""Operators that prepare a text corpus for training language models."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
