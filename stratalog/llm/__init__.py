"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. See `corpus` for the document schema shared by all operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
