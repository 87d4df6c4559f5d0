"""Operators that turn raw documents and conversations into training data for language models.

Documents have an integer ``doc_id`` and a ``text``. Both are nullable, and duplicate ids and rows are
allowed; each operator documents how it handles these cases. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
# Models are serialised in the task closure, which Spark broadcasts when it is large enough.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
