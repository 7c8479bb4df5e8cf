"""Corpus preprocessing for language model training. Nothing else in the library imports this package.

Operators take DataFrames and read only the columns they specify, so other columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
