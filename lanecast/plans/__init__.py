"""Batch jobs. Each takes ``(spark, data_dir)``, and those that write results also take an ``output_dir``."""
