"""The segmentation dashboard: revenue, attach rate and job volume by occupation and country."""
