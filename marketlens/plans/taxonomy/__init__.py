"""Taxonomy pipelines: generate, validate and apply search rules, and normalize spelling."""
