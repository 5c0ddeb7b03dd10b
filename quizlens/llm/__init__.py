"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a data folder.  Nothing else in the library imports
this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the executors with their code, so the
# library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
