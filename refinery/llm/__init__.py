"""Operators that prepare text corpora and embeddings for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns preserve the
input columns, overwriting any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pandas, pyarrow and xxhash but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
