"""Storefront filter facets derived from product tags."""
