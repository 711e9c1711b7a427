"""Prepare text corpora for training language models: extract, filter, deduplicate, encode, pack.

Operators read only their documented columns. Unless documented otherwise, null text is treated as
empty, texts are processed in full, and empty input produces an empty result.
Invalid UTF-8 bytes are decoded as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
