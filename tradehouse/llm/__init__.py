"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator reads the ``doc_id`` and ``text`` columns and ignores
all others, regardless of name. The rest of the library does not depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
