"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package that run in tasks travel with the job, so that
# executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
