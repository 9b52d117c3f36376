"""Operators that clean, filter and tokenise text corpora for language-model training.

Each module holds one operator with its own options; ``queries`` applies them to a dataset
folder. The functions that run inside tasks travel with the job, so the package need not be
installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
