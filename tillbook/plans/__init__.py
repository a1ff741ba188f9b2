"""Job entry points. Each takes a SparkSession and the directory of the source tables.

A job returns its result as a DataFrame. Jobs that write output also take a `warehouse_root`;
if it is omitted, they write to a new directory under ``spark.checkpoint.dir`` as a trial run.
"""
