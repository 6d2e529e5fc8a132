"""Preparation of training text: language, copies, private data, secrets, mixing, packing, pages and vectors.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies the operators to the tables of a folder.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package that run in tasks are sent whole, so executors need not have it installed.
register_pickle_by_value(sys.modules[__name__])
