"""Runnable jobs, one function per job: (spark, source_dir) -> DataFrame."""
