"""Operators that prepare text corpora for training language models.

Functions of this package that run in Python workers are sent along with a job, so executors
need the libraries it uses but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
