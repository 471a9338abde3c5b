"""Logistic regression and random forest classifiers: global or per-group training, and scoring from model tables.

``newton`` and ``trees`` contain the NumPy routines that run on executors; the other modules
distribute the work with Spark.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
