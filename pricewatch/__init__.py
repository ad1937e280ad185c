"""Price monitoring for Brazilian online stores, built on Apache Spark.

Data flow: watchlist -> stored pages -> snapshots -> warehouse -> reports.

- ``functions``: column expressions for money, ratings, titles, stores and page markup.
- ``runtime``: session setup, shared storage and size-based tuning.
- ``operators``: DataFrame-to-DataFrame transformations.
- ``models``: operators that are trained on the data.
- ``sources``: I/O for files, tables and databases.
- ``plans``: end-to-end batch jobs, from input paths to written outputs.
- ``streaming``: jobs that update tables as data arrives.
- ``queries``: predefined queries over a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
