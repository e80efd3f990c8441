"""Operators that turn raw pages and documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
