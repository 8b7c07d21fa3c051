"""Retail pipelines: staging, marts, data tests and customer analytics."""
