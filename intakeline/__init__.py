"""intakeline: Spark jobs that load dated complaint records, validate them and
train and apply a dispute classifier.

The package is a set of functions that take and return DataFrames.  Nothing runs
at import time; callers pass their own SparkSession and paths.

* ``sources``   read the tables and folders the jobs work on
* ``functions`` column expressions shared by the operators (JSON bodies, strict
                dates, keyed hashing)
* ``operators`` DataFrame -> DataFrame building blocks (profiling, response
                handling, landing files, the store, windows, features, model)
* ``plans``     whole jobs: read tables under a folder, run operators, write
* ``streaming`` Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
