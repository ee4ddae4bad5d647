"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# The operators run small numpy functions in Python workers. Shipping their code with the
# tasks means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
