"""Text corpus preparation for language model training: filtering, deduplication and mixing.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy, PyArrow and xxhash but not leadflow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
