"""Batch jobs. Each is called as ``job(spark, input_dir)`` and returns its result.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Input files are never modified.
"""
