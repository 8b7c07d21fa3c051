"""Shared defaults for the job site's reports. Each can be overridden through job parameters."""

from datetime import date

# Feed ID for jobs that employers post directly on the site.
HOSTED_FEED = 50461

# As-of date for the standard reports.
REPORT_DAY = date(2025, 4, 23)
