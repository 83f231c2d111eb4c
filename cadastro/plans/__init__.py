"""Queries over the registry, one function per report.

Each public query function takes ``(spark, base_dir)``, where ``base_dir``
holds the registry tables as ``<name>.parquet``, and returns a lazy
DataFrame.  Functions named ``*_frame`` take DataFrames instead, for reuse.
"""
