"""Entry points for all jobs and reports, each taking a Spark session and a data directory.

The data directory is treated as read-only and contains the input tables of ``skillmarket.schemas.TABLE_SCHEMAS`` as
``<name>.parquet``. API responses and CSV files may instead be stored as raw files in a subdirectory named after the
table.

Queries that write data accept an ``output`` directory. It defaults to a scratch directory under
``spark.checkpoint.dir`` that exists for the lifetime of the application. Results have flat schemas, with skill arrays
serialized as strings.
"""
