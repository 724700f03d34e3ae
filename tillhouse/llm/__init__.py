"""Operators that turn crawled text into training data for language models.

They work on *documents* (``doc_id``, ``text``) and *pages* (``page_id``, ``url``, ``html``). Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
