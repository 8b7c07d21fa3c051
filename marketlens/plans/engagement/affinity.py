"""Title affinity for a cohort, computed by a random walk with restart on the click graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, try_divide

from marketlens.functions.numbers import zero_if_null
from marketlens.operators.joins import hot_keys, salted_join
from marketlens.plans.engagement.clicks import is_click, filter_job_seeker_traffic
from marketlens.plans.engagement.cohort import flag_cohort_members
from marketlens.sources.workspace import materialize

_STEPS_PER_CHECKPOINT = 3


def compute_title_affinity(
    impressions: DataFrame,
    cohort: DataFrame,
    steps: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Score each clicked title by the share of the cohort's weight it receives in the last step.

    Cohort accounts start with equal weights. In each step, accounts distribute their weight evenly
    over the titles they clicked, and titles distribute theirs over their accounts; a fraction
    ``restart_prob`` is then reset to the initial weights. Weight propagates only along click edges,
    so no title-title or account-account pairs are generated.
    """
    clicks = (
        filter_job_seeker_traffic(impressions)
        .filter(is_click())
        .select("account_id", "title_id")
        .dropna()
    )
    edges = materialize(
        clicks.transform(flag_cohort_members(cohort)).distinct(), "click-links"
    )
    skewed_keys = {key: hot_keys(edges, [key]) for key in ("account_id", "title_id")}

    def propagate(shares: DataFrame, source_key: str) -> DataFrame:
        return salted_join(
            edges, shares, [source_key], "inner", skewed_keys[source_key]
        )

    # Every node emits a weight in every step, even if 0, so a node's row count equals its degree.
    initial_weight = F.max("in_cohort").cast("double")
    incoming_weight = F.sum("share")
    degree = count("*")
    accounts = edges.groupBy("account_id").agg((initial_weight / degree).alias("share"))
    for step in range(1, steps):
        titles = propagate(accounts, "account_id").groupBy("title_id")
        titles = titles.agg((incoming_weight / degree).alias("share"))
        weight = (1 - restart_prob) * incoming_weight + restart_prob * initial_weight
        accounts = propagate(titles, "title_id").groupBy("account_id")
        accounts = accounts.agg((weight / degree).alias("share"))
        if step % _STEPS_PER_CHECKPOINT == 0:
            accounts = materialize(accounts, "walk")

    member_count = (
        edges.filter("in_cohort").select(count_distinct("account_id")).scalar()
    )
    titles = (
        propagate(accounts, "account_id")
        .groupBy("title_id")
        .agg(incoming_weight.alias("weight"))
    )
    return titles.select(
        "title_id", zero_if_null(try_divide("weight", member_count)).alias("affinity")
    )
