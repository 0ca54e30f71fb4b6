"""Operators that turn a raw text corpus into training data: filtering, deduplication, mixing, packing and storage."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
