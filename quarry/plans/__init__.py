"""End-to-end jobs over a folder of Parquet tables.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
tables, and returns a DataFrame.  Jobs that also maintain a table write it
under the session's shared checkpoint folder (see :func:`quarry.session.table_dir`)
or to an explicit path given to the underlying function.

Where a job's result can be stated in plain SQL, the SQL sits beside it as a
module constant ending in ``_SQL``; the tests run it in DuckDB over the same
tables and compare.
"""
