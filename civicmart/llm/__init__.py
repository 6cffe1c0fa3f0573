"""Preparing text corpora for language-model training on Spark.

Each module holds one operator over a table of documents, conversations or
embeddings, and the job that applies it to the tables of a source folder.  The
rest of the library does not import this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so it need not be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
