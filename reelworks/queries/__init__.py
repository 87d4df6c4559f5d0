"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries bind the library's plans, jobs and streams to the tables in ``data_dir``. Any writes go to a
new path in the shared scratch directory, so queries can be rerun without affecting existing output.
"""
