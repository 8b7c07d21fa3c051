"""Time ranges and filters for the visibility reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from marketlens.functions.dates import Period
from marketlens.plans.site import HOSTED_FEED, REPORT_DAY


@dataclass(frozen=True)
class VisibilityScope:
    """The time range of each input, plus the feed, tag and partner label filters."""

    rules: Period
    updates: Period
    partners: Period
    snapshots: Period
    excluded_feed: int = HOSTED_FEED
    # These tag ids and tags identify rules that hide jobs for risk reasons.
    excluded_tag_ids: Sequence[str] = ("997",)
    excluded_tags: Sequence[str] = ("cat_risk",)
    partner_label: str = "jobs_platform_partner"

    @classmethod
    def looking_back(cls, day: date, since: date) -> "VisibilityScope":
        """Build a scope for the rules and jobs on ``day``, with a lookback starting at ``since``.

        Updates are included through the end of ``day``, and partner labels only up to its start.
        """
        return cls(
            rules=Period.of_days(day),
            updates=Period.of_days(since, day),
            partners=Period(
                datetime.combine(since, time.min), datetime.combine(day, time.min)
            ),
            snapshots=Period.of_days(day),
        )


STANDARD_SCOPE = VisibilityScope.looking_back(REPORT_DAY, since=date(2025, 3, 23))
