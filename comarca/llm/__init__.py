"""Operators that prepare a text corpus for training language models."""

from pyspark import cloudpickle

import comarca

# Pickle the package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(comarca)
