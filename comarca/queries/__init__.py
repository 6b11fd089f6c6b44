"""Entry points that run each job and analysis on landed tables, given `(spark, data_dir)`.

These are thin wrappers that pass the landed tables to the library. Job output is written to a
scratch directory that lasts for the lifetime of the application; call the job directly to choose
the output location.
"""
