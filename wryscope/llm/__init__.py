"""Operators that turn a document corpus into training data for language models.

Nothing else in the library depends on this package. Its executor-side code is pickled by value with each job,
so executors need numpy, pyarrow, regex, xxhash, zstandard and tokenizers, but not the library itself.
"""

from pyspark import cloudpickle

import wryscope

cloudpickle.register_pickle_by_value(wryscope)
