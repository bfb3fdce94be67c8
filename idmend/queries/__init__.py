"""Every report and job as a function of `(spark, data_dir)`, where `data_dir` contains a snapshot.

Reports read the snapshot directly. Jobs that write run against a sandbox copy, so the snapshot
is never modified. Each `NAME_SQL` constant is a DuckDB reference query for the function `name`,
not optimized for scale; the tests check that the two return the same result.
"""
