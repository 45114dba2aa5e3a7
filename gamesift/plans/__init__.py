"""Pipelines composed from operators, with one package per domain.

`jobs` contains the entry points: each takes the inputs, a warehouse and job parameters, writes tables and returns
a summary report. `queries` contains functions of `(spark, data_dir)` that each query a snapshot of the raw tables;
those that return a job's output run the job in a temporary warehouse. `sql` contains independent reference
implementations in plain SQL, which the tests compare the queries against.
"""
