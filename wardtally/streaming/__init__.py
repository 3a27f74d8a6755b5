"""Structured Streaming jobs. Each takes ``(spark, data_dir, output_dir, pace)``.

Checkpoints are stored alongside the outputs, so restarting a job with the same ``output_dir``
resumes where it stopped. Each job returns its stored result when it terminates.
"""
