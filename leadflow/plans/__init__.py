"""Named queries that run the library's operators and jobs on a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that depend on the report time
or time zone also take a `clock`. Queries that write output also take a `folder`, which defaults to
a new directory under the cluster's checkpoint directory.
"""
