"""Prepare text corpora for training language models. Nothing else in the library depends on this package.

Document operators take a DataFrame with an integer `doc_id` column and a `text` column. Unless documented otherwise,
they preserve all input rows and columns, and an output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
