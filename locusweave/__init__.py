"""locusweave: genomic annotation releases to conformed, query-ready Parquet on Spark.

The package is organised the way a load runs:

* ``sources``   - readers for delimited text in its many dialects, archives and file sets
* ``functions`` - column expressions (locus clean-up, packed fields, name rules, predictor votes)
* ``operators`` - DataFrame to DataFrame steps built from those expressions
* ``sinks``     - Parquet writers: whole, single-file, partitioned, partition refresh, bundles, CSV chunks
* ``plans``     - one declared specification and convert function per source release, plus the
                  analytical queries that join and summarise the loaded tables
* ``streaming`` - incremental loads with Structured Streaming
"""

__version__ = "0.1.0"
