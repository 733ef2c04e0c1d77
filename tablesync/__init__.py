"""Copy relational source tables into a partitioned Parquet warehouse with Spark.

The library is a set of DataFrame and Spark SQL operations:

* ``sources``    read source tables (JDBC, with optional range-split parallel reads).
* ``operators``  resolve and validate control rows, stamp and conform batches,
                 create / reload / rebuild catalog tables, keep catalog partitions
                 in step with storage, write lineage, and the data-quality,
                 change-data and profiling jobs that surround a copy.
* ``streaming``  Structured Streaming variants of the append and change-log jobs.
* ``plans``      ready-made jobs of ``(spark, source_dir)`` that read the source
                 tables of a warehouse export directory and return a DataFrame.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
