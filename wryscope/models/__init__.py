"""Feature sets, classifiers and cross-validated model selection."""

from pyspark import cloudpickle

import wryscope

# Pickle the few functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(wryscope)
