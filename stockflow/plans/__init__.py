"""Batch jobs and reports.

Entry points taking ``(spark, data_dir)`` run a job over the full tables in ``data_dir`` and
return its result. For jobs that write output, the entry point uses a new scratch directory;
the underlying job function in the same module takes explicit paths.
"""
