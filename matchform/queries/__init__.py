"""Predefined queries over a feed directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A query that wraps a job runs the whole job and writes to a new directory under
`spark.checkpoint.dir`. To keep the output, call the job in `matchform.plans` or
`matchform.streaming` directly.
"""
