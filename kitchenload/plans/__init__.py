"""Analytical jobs.  Each public job is ``job(spark, data_dir, **params) -> DataFrame``
reading the extracts below ``data_dir``; the building blocks take DataFrames."""
