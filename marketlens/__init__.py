"""Spark analytics jobs for a job site and an online store.

``functions`` builds column expressions, ``operators`` provides generic DataFrame transformations,
``sources`` reads and writes tables, ``plans`` groups the batch jobs by domain, and ``streaming``
updates results incrementally as rows arrive.
"""

__version__ = "0.1.0"
