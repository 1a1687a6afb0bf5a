"""Named queries: the jobs and reports that run against the tables in a data folder.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write
also accept an ``output`` folder, which defaults to a temporary folder scoped to the application.
Keyword-only parameters are query settings that can be overridden from the command line.
Each module's companion ``<module>_sql`` defines the equivalent DuckDB SQL for the tests.
"""
