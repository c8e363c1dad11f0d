"""Brand monitoring on Spark: collect, clean, score and report on social posts about companies."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialized with their tasks,
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
