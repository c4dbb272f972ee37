"""statline: statistics, model fitting and taxi-fleet analytics on Spark DataFrames.

The package is organised by what the code does:

* ``sources``   -- declared table schemas, readers and stream replay of stored tables
* ``functions`` -- column-expression helpers (time, geo, text, hashing) that stay JVM-side
* ``operators`` -- reusable statistical and relational operators on DataFrames
* ``plans``     -- the jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame
* ``streaming`` -- Structured Streaming jobs over the meter and fare feeds
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package (pandas UDFs, grouped functions) travel to the
# workers by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
