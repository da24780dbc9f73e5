"""Prepare a corpus of documents for training: filter, deduplicate, scan, mix, pack and shard."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
