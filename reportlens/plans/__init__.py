"""Named jobs over a folder of report tables.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables in ``base_dir`` and composes operators.  Jobs whose purpose is to
produce a table (the clean table, current versions, quarantine) write it below
the shared folder named by ``spark.checkpoint.dir`` and return it read back.
"""
