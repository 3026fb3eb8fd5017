"""linepulse: subscriber-profile, top-up, cohort and customer-care jobs on Spark.

Every job is a function from DataFrames (or a source folder of Parquet tables) to a
DataFrame, built from Spark's own expressions so Catalyst can push filters into the scan,
prune columns and pick join strategies.

Subpackages:

* ``sources``    reading the input tables, declared schemas, ingestion, the stored-table writer
* ``functions``  column expressions: trimming, number parsing, masks and hashes
* ``operators``  reusable DataFrame operators: top-k per key, surrogate keys, graphs, gaps
* ``plans``      the jobs themselves, one function per job taking ``(spark, source_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
