"""Structured Streaming jobs that incrementally update result tables.

The jobs accept arbitrarily late data, so none uses a watermark. Final results are independent of
input order and micro-batch boundaries. See ``jobs`` for the entry points.
"""
