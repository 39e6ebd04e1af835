"""hitmeter: API-usage metering on Spark.

Counts the hits each client key makes over a trailing window at every slide
tick, falls to explicit zeros when a key goes quiet, and keeps an expiring
per-site store of current counts.  Everything is expressed with Spark
DataFrames, Spark SQL functions and Structured Streaming, so the same code
runs on a laptop and on a large cluster.

Sub-packages:

* ``functions``  column expressions (payload parsing, form encoding, documents)
* ``sources``    table schemas, readers and writers (message folders, store tables)
* ``operators``  DataFrame -> DataFrame building blocks (windows, state, reports)
* ``plans``      whole jobs and named queries over a folder of tables
* ``streaming``  the continuous versions of the counting jobs
"""

from hitmeter.settings import MeterSettings

__all__ = ["MeterSettings"]
