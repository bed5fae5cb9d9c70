"""Operations for building training corpora from large document tables.

Functions of this package that run on executors travel with their jobs, so
executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
