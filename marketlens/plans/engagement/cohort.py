"""Job seeker cohorts, selected by resume attributes."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketlens.operators.joins import LookupTable


@dataclass(frozen=True)
class CohortCriteria:
    """Criteria that a single searchable resume must meet for its account to be in a cohort.

    The patterns are case-sensitive regular expressions that may match anywhere in the text.
    """

    country: str
    since: date
    degree_pattern: str
    title_pattern: str
    excluded_title_pattern: str | None = None

    def are_met(self) -> Column:
        """Return whether a profile row meets all criteria; a null never satisfies a criterion."""
        condition = (
            (col("profile_date") >= self.since)
            & (col("country") == self.country)
            & (col("searchable") == "yes")
            & col("degree").rlike(self.degree_pattern)
            & col("last_title").rlike(self.title_pattern)
        )
        if self.excluded_title_pattern is None:
            return condition
        return condition & ~col("last_title").rlike(self.excluded_title_pattern)


# The default cohort: people with a law degree who last worked as attorneys, excluding assistants.
ATTORNEYS = CohortCriteria(
    country="us",
    since=date(2011, 1, 1),
    degree_pattern="law|attorney",
    title_pattern="attorney",
    excluded_title_pattern="assistant",
)


def select_cohort(profiles: DataFrame, criteria: CohortCriteria) -> DataFrame:
    """Return the accounts with a qualifying resume and the date each first qualified."""
    return (
        profiles.filter(criteria.are_met() & col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.min("profile_date").alias("first_qualified"))
    )


def flag_cohort_members(cohort: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``in_cohort``, which is false for a null ``account_id``.

    ``cohort`` must have one row per account. The input isn't shuffled as long as the cohort is
    small enough to broadcast.
    """
    members = LookupTable(
        cohort.select("account_id", lit(True).alias("in_cohort")), expands=False
    )
    return lambda df: members.join_to(df, ["account_id"], "left").fillna(
        {"in_cohort": False}
    )
