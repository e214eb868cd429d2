"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library depends on this package. Its executor-side code is pickled by value with each
job, so executors need NumPy, PyArrow, xxhash and tokenizers, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
