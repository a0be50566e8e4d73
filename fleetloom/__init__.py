"""Vehicle and robot telemetry on Spark: load logs, store them as tables, validate and analyse them."""

import copyreg
import struct
import sys

from pyspark import cloudpickle

# Pickle task code and its struct layouts by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
copyreg.pickle(struct.Struct, lambda layout: (struct.Struct, (layout.format,)))
