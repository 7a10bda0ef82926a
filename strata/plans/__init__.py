"""Complete jobs over a folder of tables.

Every job is a function ``job(spark, root) -> DataFrame`` where ``root`` is the
folder holding the service's tables as ``<name>.parquet``.  Jobs read only the
columns they use; Catalyst pushes their filters into the Parquet scans.
"""
