"""The study's jobs, organized by subject area.

Every job is a function ``job(spark, data_dir, ...)`` that reads the study's tables from
``data_dir`` and returns a DataFrame. Jobs that write files take an output directory, which
defaults to a new directory in the cluster's shared workspace. Jobs that can be expressed in SQL
have a ``.sql`` file of the same name alongside them, and the tests compare the two results.
"""
