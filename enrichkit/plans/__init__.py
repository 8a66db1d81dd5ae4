"""Batch jobs.

Each module holds DataFrame-level job functions (inputs in, result out) and,
for each, a ``*_job(spark, folder)`` wrapper that reads the input tables from
``folder`` so the job can be run directly over a set of tables.
"""
