"""Text preprocessing for language model training: filtering, deduplication, archiving, tokenization and layout.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the third-party dependencies installed, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
