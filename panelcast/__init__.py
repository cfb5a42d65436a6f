"""Daily demand forecasting for many stores, as Spark DataFrame operators and jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that Python helpers are serialized with their tasks. Executors then need this
# package's dependencies, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
