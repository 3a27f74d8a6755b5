"""Batch jobs that write outputs. Each takes ``(spark, data_dir, output_dir)``.

Each job returns its main result, read back from the written output. If ``output_dir`` is omitted,
it writes to a temporary directory that exists for the lifetime of the Spark application.
"""
