"""Operators that turn crawled text into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` and returns
every input row with result columns added. Other columns pass through, unless a result column of
the same name overwrites them. Empty input produces empty output. When rows are compared, those
with the same id and text are treated as one document, and null ids sort last.

``jobs`` applies the operators to a directory of tables. The rest of the library doesn't depend on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
