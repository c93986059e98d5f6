"""lakeshot: snapshot ingestion of paged REST APIs and load analytics on Spark.

The package is organised by kind of work:

* ``sources``   - readers: parquet inputs, the paged REST connector, JSON scans.
* ``functions`` - column expressions (audit columns, clocks, paths, JSON helpers).
* ``operators`` - DataFrame -> DataFrame jobs over audit, request-log,
  manifest, landing-folder and payload tables.
* ``plans``     - end-to-end load plans that write files: staging, single-file
  snapshots, publishing, the whole ingestion job.
* ``streaming`` - Structured Streaming variants with checkpointed state.
"""

__all__ = ["session"]
