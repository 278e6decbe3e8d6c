"""Operators that prepare text for training language models.

Each operator is a function of DataFrames in its own module; ``queries``
applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel inside each job, so executors need no
# installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
