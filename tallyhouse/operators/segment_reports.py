"""Business reports built from account scores.

Scores and customers both have one row per account, so their joins are not skewed and Spark chooses the join strategy.
Accounts without a profile are dropped only from inner-joined reports. Windows here run over a few aggregated rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count_if,
    create_map,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
)

from tallyhouse.domain import SEGMENTS
from tallyhouse.functions.numbers import exceeds_share, percent, rounded_mean
from tallyhouse.operators.ranking import add_running_totals
from tallyhouse.operators.rfm import METRICS
from tallyhouse.rules import DEFAULT_RULES, Rules

# Marketing campaign that targets each segment.
CAMPAIGN_BY_SEGMENT = {
    "HIGH_VALUE": "RETAIN",
    "NEW_CUSTOMER": "NURTURE",
    "AT_RISK": "RE_ENGAGE",
    "DORMANT": "WIN_BACK",
}


def _count_segment_accounts(segment: str) -> Column:
    return count_if(col("segment") == segment)


def _avg_spend() -> Column:
    """Return the unweighted mean of ``monetary_avg``, so each account counts once regardless of its volume."""
    return rounded_mean("monetary_avg", 2).alias("avg_spend")


def _avg_freq() -> Column:
    return F.round(avg("frequency"), 1).alias("avg_freq")


def _avg_rfm() -> Column:
    return F.round(avg("rfm_total"), 2).alias("avg_rfm")


def _add_share_and_alert(
    segments: DataFrame, rules: Rules, *partition_cols: str
) -> DataFrame:
    """Add ``pct`` and ``alert`` to per-segment ``customers`` counts, within each ``partition_cols`` group."""
    window = Window.partitionBy(*partition_cols)
    total_accounts = F.sum("customers").over(window)
    at_risk = expr("sum(if(segment = 'AT_RISK', customers, 0))").over(window)
    return segments.withColumns(
        {
            "pct": F.round(percent(col("customers"), total_accounts), 1),
            "alert": exceeds_share(at_risk, total_accounts, rules.alert_pct),
        }
    )


def segment_counts(scores: DataFrame) -> DataFrame:
    """Count accounts per segment, largest first."""
    return scores.groupBy("segment").count().orderBy(desc("count"), "segment")


def segment_share(scores: DataFrame) -> DataFrame:
    """Return each segment's account count and percentage of the portfolio, largest first."""
    share = percent(col("count"), F.sum("count").over(Window.partitionBy()))
    return (
        scores.groupBy("segment")
        .count()
        .withColumn("pct", F.round(share, 1))
        .orderBy(desc("count"), "segment")
    )


def segment_summary(scores: DataFrame) -> DataFrame:
    """Return each segment's account count, average RFM total and average spend, highest score first."""
    summary = scores.groupBy("segment").agg(
        F.count("*").alias("customers"), _avg_rfm(), _avg_spend()
    )
    return summary.orderBy(desc("avg_rfm"), "segment")


def compute_segment_average_score(scores: DataFrame) -> DataFrame:
    """Compute each segment's unrounded average RFM total and account count, highest score first."""
    averages = scores.groupBy("segment").agg(
        avg("rfm_total").alias("avg_score"), F.count("*").alias("count")
    )
    return averages.orderBy(desc("avg_score"), "segment")


def segment_spend(scores: DataFrame) -> DataFrame:
    """Return each segment's average transaction amount and frequency, highest spend first."""
    return (
        scores.groupBy("segment")
        .agg(_avg_spend(), _avg_freq())
        .orderBy(desc("avg_spend"), "segment")
    )


def build_segment_overview(
    scores: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the segment summary with share, profile coverage, transaction count and the portfolio alert."""
    profiles = customers.select("account_id", lit(True).alias("has_profile"))
    segments = (
        scores.join(profiles, "account_id", "left")
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            F.count("has_profile").alias("with_profile"),
            F.sum("frequency").alias("completed_rows"),
            _avg_rfm(),
            _avg_spend(),
        )
    )
    return _add_share_and_alert(segments, rules).select(
        "segment",
        "customers",
        "with_profile",
        "completed_rows",
        "pct",
        "avg_rfm",
        "avg_spend",
        "alert",
    )


def account_type_drilldown(
    scores: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the segment report and at-risk alert for each account type."""
    segments = (
        scores.join(customers, "account_id")
        .groupBy("account_type", "segment")
        .agg(F.count("*").alias("customers"), _avg_spend(), _avg_freq())
    )
    return _add_share_and_alert(segments, rules, "account_type").select(
        "account_type", "segment", "customers", "pct", "avg_spend", "avg_freq", "alert"
    )


def portfolio_summary(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return a single-row summary of portfolio health. The alert uses the unrounded at-risk share."""
    total = F.count("*")
    at_risk = _count_segment_accounts("AT_RISK")
    return scores.agg(
        total.alias("total"),
        _count_segment_accounts("HIGH_VALUE").alias("high_value"),
        at_risk.alias("at_risk"),
        _count_segment_accounts("DORMANT").alias("dormant"),
        _avg_spend(),
        F.round(percent(at_risk, total), 1).alias("at_risk_pct"),
        exceeds_share(at_risk, total, rules.alert_pct).alias("alert"),
    )


def total_summary(scores: DataFrame) -> DataFrame:
    """Return one row of ``rfm_total`` summary statistics, with interpolated quartiles and a dormant account count."""
    score_counts = scores.groupBy("rfm_total").agg(
        F.count("*").alias("n"), _count_segment_accounts("DORMANT").alias("dormant")
    )
    stats = score_counts.selectExpr(
        "coalesce(sum(n), 0) AS accounts",
        "coalesce(sum(dormant), 0) AS dormant_accounts",
        "sum(n * rfm_total) / sum(n) AS mean_total",
        "sum(n * rfm_total * rfm_total) AS squares",
        "min(rfm_total) AS min_total",
        "percentile(rfm_total, array(0.25, 0.5, 0.75), n) AS quartiles",
        "max(rfm_total) AS max_total",
    )
    return stats.selectExpr(
        "accounts",
        "dormant_accounts",
        "mean_total",
        "sqrt(try_divide(squares - accounts * mean_total * mean_total, accounts - 1)) AS std_total",
        "min_total",
        "quartiles[0] AS q1",
        "quartiles[1] AS median",
        "quartiles[2] AS q3",
        "max_total",
    )


def total_histogram(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the account count for every possible RFM total, including empty bins, along with the overall mean."""
    bin_aggs = [
        struct(
            lit(total).alias("rfm_total"),
            count_if(col("rfm_total") == total).alias("accounts"),
        )
        for total in range(len(METRICS), len(METRICS) * rules.score_bins + 1)
    ]
    histogram = scores.agg(
        array(*bin_aggs).alias("bars"), avg("rfm_total").alias("mean_total")
    )
    return histogram.select(inline("bars"), "mean_total")


def top_accounts(scores: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` accounts by RFM total. Ties are common and are broken by ascending account id."""
    order_by = [desc("rfm_total"), asc("account_id")]
    top_scores = (
        scores.select("account_id", "rfm_total", "segment")
        .orderBy(*order_by)
        .limit(count)
    )
    return top_scores.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def _get_high_value_profiles(scores: DataFrame, customers: DataFrame) -> DataFrame:
    profiles = scores.filter("segment = 'HIGH_VALUE'").join(customers, "account_id")
    return profiles.orderBy(desc("rfm_total"), "account_id")


def high_value_customers(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the high-value customers, highest RFM total first."""
    return _get_high_value_profiles(scores, customers).select(
        "account_id", "full_name", "province", "account_type", "rfm_total", "segment"
    )


def high_value_profiles(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the high-value customers with their RFM metrics, highest RFM total first."""
    avg_spend = F.round("monetary_avg", 2).alias("avg_spend")
    return _get_high_value_profiles(scores, customers).select(
        "account_id",
        "full_name",
        "province",
        "account_type",
        "recency_days",
        "frequency",
        avg_spend,
        "rfm_total",
    )


def at_risk_recent(
    scores: DataFrame, customers: DataFrame, within_days: int = 60
) -> DataFrame:
    """Return recently active at-risk customers, who can still be re-engaged, most recent first."""
    return (
        scores.filter(
            (col("segment") == "AT_RISK") & (col("recency_days") <= within_days)
        )
        .join(customers, "account_id")
        .select(
            "account_id",
            "full_name",
            "province",
            "recency_days",
            "frequency",
            "rfm_total",
        )
        .orderBy("recency_days", "account_id")
    )


def province_segment_counts(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Count accounts per province and segment, with each province's largest segment first."""
    counts = scores.join(customers, "account_id").groupBy("province", "segment").count()
    return counts.orderBy("province", desc("count"), "segment")


def province_segment_pivot(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Pivot account counts to one row per province and one column per segment, with zero for empty segments."""
    count_aggs = [
        _count_segment_accounts(segment).alias(segment.lower()) for segment in SEGMENTS
    ]
    return scores.join(customers, "account_id").groupBy("province").agg(*count_aggs)


def build_province_segment_stack(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each segment's bottom and top offsets for a stacked bar chart by province."""
    segment_structs = []
    bottom = lit(0).cast("bigint")
    for stack_order, segment in enumerate(SEGMENTS, start=1):
        count = col(segment.lower())
        segment_structs.append(
            struct(
                lit(segment).alias("segment"),
                lit(stack_order).alias("stack_order"),
                count.alias("count"),
                bottom.alias("bar_bottom"),
                (bottom + count).alias("bar_top"),
            )
        )
        bottom = bottom + count
    return province_segment_pivot(scores, customers).select(
        "province", inline(array(*segment_structs))
    )


def get_recency_frequency_points(scores: DataFrame) -> DataFrame:
    """Return one point per account for the recency vs. frequency scatter plot."""
    return scores.select("account_id", *METRICS, "segment")


def compute_recency_frequency_density(scores: DataFrame) -> DataFrame:
    """Aggregate accounts with the same segment, recency and frequency into one weighted scatter plot point."""
    return scores.groupBy("segment", "recency_days", "frequency").agg(
        F.count("*").alias("accounts"), avg("monetary_avg").alias("avg_spend")
    )


def build_campaign_lists(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Assign each scored customer a campaign and a call order within its province list, highest spend first.

    ``scores`` must include ``total_spend``. List sizes can be heavily skewed, so row numbers are computed over
    slices of each list.
    """
    campaign_map = create_map(
        *[lit(item) for pair in CAMPAIGN_BY_SEGMENT.items() for item in pair]
    )
    contacts = scores.join(customers, "account_id").select(
        "account_id",
        "full_name",
        "province",
        campaign_map[col("segment")].alias("campaign"),
        "total_spend",
    )
    order_by = [desc("total_spend"), asc("account_id")]
    return add_running_totals(
        contacts, order_by, {"call_order": lit(1)}, group=("campaign", "province")
    )
