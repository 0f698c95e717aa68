"""Text operators for preparing language-model training data.

Functions that run inside Spark tasks are shipped by value, so executors need
numpy, pyarrow and (for the token operators) tokenizers, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
