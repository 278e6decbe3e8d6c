"""Readers of order lines and of the tables that come with them."""

import sys

from pyspark import cloudpickle

# Functions of this package travel inside each job, so executors need no
# installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
