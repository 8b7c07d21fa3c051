"""Batch jobs, organized into one package per subject area.

In each package, ``jobs`` contains the entry points, which take a SparkSession and the input data
directory. The other modules implement the logic as DataFrame transformations, and ``sql`` contains
an independent reference query for each exact result, which the tests compare with the job's output.
"""
