"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface over DataFrames;
``queries`` applies them to stored tables. Code that runs in Python workers is
shipped by value, so executors need the third-party packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
