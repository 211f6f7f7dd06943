"""Operators that turn raw documents into training data for language models.

Each operator reads only the columns it documents, so additional columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
