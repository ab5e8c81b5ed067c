"""Jobs: the named queries of the product, each a function of (spark, data_dir).

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that write files put them in fresh folders under the session's
``spark.checkpoint.dir``.
"""
