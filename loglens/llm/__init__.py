"""Operators for preparing language-model training text with Spark.

Each module holds one operator with a general interface over DataFrames; ``jobs``
applies them to a folder of tables.  Operators read the columns they are told to and
ignore all others, so extra columns never clash with their own.
"""

import sys

from pyspark import cloudpickle

# The package's functions travel with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
