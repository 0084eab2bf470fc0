"""Operators that prepare text corpora for training language models.

Functions that run in Python tasks travel with the job, so executors don't need
this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
