"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables. Nothing else in the library imports this package. Its Python
steps travel with their tasks, so executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
