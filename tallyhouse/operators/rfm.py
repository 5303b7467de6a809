"""Per-account recency, frequency and monetary value (RFM) metrics, scores and segments.

Transactions are partially aggregated per account before the single shuffle, so high-volume accounts do not cause skew.
Cut points for the score bins are then computed across accounts, and scoring is a projection.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.errors import DataError
from tallyhouse.functions.numbers import (
    exceeds_share,
    mean_amount,
    money_total,
    percent,
)
from tallyhouse.operators.quantiles import (
    Distribution,
    get_cut_positions,
    get_cut_points,
    compute_order_statistics,
)
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.scratch import materialize

METRICS = ("recency_days", "frequency", "monetary_avg")
SCORE_COLUMNS = (
    "account_id",
    *METRICS,
    "r_score",
    "f_score",
    "m_score",
    "rfm_total",
    "segment",
)

CutPoints = Mapping[str, Sequence[float | Column]]


def filter_completed(transactions: DataFrame) -> DataFrame:
    """Return completed transactions, the only ones that count towards behavioural metrics."""
    return transactions.filter("status = 'COMPLETED'")


def activity_total_aggs() -> list[Column]:
    """Return the aggregate expressions used to derive the RFM metrics. Credits and debits both count as spend."""
    return [
        expr("max(transaction_date) AS last_date"),
        expr("count(*) AS frequency"),
        expr("sum(abs(amount)) AS total_spend"),
    ]


def combined_total_aggs() -> list[Column]:
    """Return the aggregate expressions that combine partial totals from :func:`activity_total_aggs`."""
    return [
        F.max("last_date").alias("last_date"),
        F.sum("frequency").alias("frequency"),
        money_total(F.sum("total_spend")).alias("total_spend"),
    ]


def account_totals(transactions: DataFrame) -> DataFrame:
    """Compute ``last_date``, ``frequency`` and ``total_spend`` per account from completed transactions."""
    return (
        filter_completed(transactions).groupBy("account_id").agg(*activity_total_aggs())
    )


def add_rfm_metrics(totals: DataFrame, as_of: date) -> DataFrame:
    """Add ``recency_days`` (negative for activity after ``as_of``) and ``monetary_avg`` to account totals."""
    return totals.withColumns(
        {
            "recency_days": datediff(lit(as_of), "last_date"),
            "monetary_avg": mean_amount(col("total_spend"), col("frequency")),
        }
    )


def compute_account_metrics(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute totals and RFM metrics for every account with a completed transaction."""
    return add_rfm_metrics(account_totals(transactions), rules.as_of)


def compute_exact_cut_points(
    metrics: DataFrame, bins: int, strict: bool = False
) -> dict[str, list[float]]:
    """Compute exact quantile cut points for each metric. Scans ``metrics`` several times.

    With many tied values, a cut point can equal the next one or the maximum, which leaves a bin empty.
    If ``strict`` is set, this raises ``DataError``.
    """
    cut_points = {}
    order_stats = compute_order_statistics(
        metrics, METRICS, lambda size: [*get_cut_positions(size, bins), size - 1]
    )
    for (_, metric), distribution in order_stats.items():
        cut_points[metric] = get_cut_points(distribution, bins)
        if (
            strict
            and len({*cut_points[metric], distribution.at[distribution.size - 1]})
            < bins
        ):
            raise DataError(
                f"too many accounts share their {metric} to fill {bins} bins"
            )
    return cut_points


def compute_approx_cut_points(
    metrics: DataFrame, bins: int, rank_error: float = 0.0005
) -> dict[str, list[float]]:
    """Estimate cut points with a single-pass quantile sketch. The relative rank error is at most ``rank_error``."""
    probabilities = [i / bins for i in range(1, bins)]
    return dict(
        zip(
            METRICS,
            metrics.approxQuantile(list(METRICS), probabilities, rank_error),
            strict=True,
        )
    )


def assign_segment(
    total: Column, recency_score: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return the segment for a total score and recency score, using the first matching rule."""
    return (
        when(total >= rules.high_value_min, "HIGH_VALUE")
        .when(
            (total >= rules.new_customer_min) & (recency_score == rules.score_bins),
            "NEW_CUSTOMER",
        )
        .when(total >= rules.at_risk_min, "AT_RISK")
        .otherwise("DORMANT")
    )


def build_score_columns(
    cut_points: CutPoints, rules: Rules = DEFAULT_RULES
) -> dict[str, Column]:
    """Build column expressions for the three RFM scores, their total and the segment.

    A value's bin is 1 plus the number of cut points it exceeds, so ties always get the same score, which ``ntile``
    does not guarantee. Recency is scored in reverse: fewer days give a higher score.
    """
    recency_bin, frequency_score, monetary_score = (
        sum(
            ((col(metric) > cut).cast("int") for cut in cut_points.get(metric, ())),
            lit(1),
        )
        for metric in METRICS
    )
    recency_score = rules.score_bins + 1 - recency_bin
    total = recency_score + frequency_score + monetary_score
    return {
        "r_score": recency_score,
        "f_score": frequency_score,
        "m_score": monetary_score,
        "rfm_total": total,
        "segment": assign_segment(total, recency_score, rules),
    }


def score_metrics(
    metrics: DataFrame, rules: Rules = DEFAULT_RULES, strict: bool = False
) -> DataFrame:
    """Add exact scores and the segment to ``metrics``, which should be a table or a materialised result."""
    return metrics.withColumns(
        build_score_columns(
            compute_exact_cut_points(metrics, rules.score_bins, strict), rules
        )
    )


def score_accounts(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES, strict: bool = False
) -> DataFrame:
    """Compute totals, metrics, exact scores and the segment for every account with a completed transaction."""
    return score_metrics(
        materialize(compute_account_metrics(transactions, rules)), rules, strict
    )


def score_accounts_approx(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`score_accounts`, but with approximate cut points. Scores can differ only near a cut point."""
    metrics = materialize(compute_account_metrics(transactions, rules))
    return metrics.withColumns(
        build_score_columns(compute_approx_cut_points(metrics, rules.score_bins), rules)
    )


def compute_tertile_edges(metrics: DataFrame) -> DataFrame:
    """Compute each metric's minimum, maximum, two interpolated tertiles and account count per bin."""
    metrics = materialize(metrics)

    def get_interpolation_positions(size: int) -> list[int]:
        return [
            min(position + offset, size - 1)
            for position in get_cut_positions(size, 3)
            for offset in (0, 1)
        ]

    def interpolate_tertile(distribution: Distribution, tertile: int) -> float:
        position, remainder = divmod(tertile * (distribution.size - 1), 3)
        lower = distribution.at[position]
        return (
            lower + (distribution.at[position + 1] - lower) * remainder / 3
            if remainder
            else lower
        )

    def summarize_metric(metric: str, dist: Distribution) -> Column:
        value = col(metric)
        lower, upper = get_cut_points(dist, 3)
        edges = [
            F.min(value),
            lit(interpolate_tertile(dist, 1)),
            lit(interpolate_tertile(dist, 2)),
            F.max(value),
        ]
        bin_conditions = [
            value <= lower,
            (value > lower) & (value <= upper),
            value > upper,
        ]
        return struct(lit(metric), *edges, *map(count_if, bin_conditions)).cast(schema)

    schema = """struct<metric string, min_value double, lower_edge double, upper_edge double, max_value double,
                       low_accounts bigint, middle_accounts bigint, high_accounts bigint>"""
    order_stats = compute_order_statistics(
        metrics, METRICS, get_interpolation_positions
    )
    summaries = array(
        *[
            summarize_metric(metric, distribution)
            for (_, metric), distribution in order_stats.items()
        ]
    )
    return metrics.agg(summaries.cast(f"array<{schema}>").alias("metrics")).select(
        inline("metrics")
    )


def compare_scoring_rules(
    metrics: DataFrame, rule_sets: Mapping[int, Rules]
) -> DataFrame:
    """Compute the segment distribution and alert per rule set, sharing one cut point computation across all sets."""
    metrics = materialize(metrics)
    bin_counts = {rules.score_bins for rules in rule_sets.values()}
    order_stats = compute_order_statistics(
        metrics,
        METRICS,
        lambda size: [
            position
            for bins in bin_counts
            for position in get_cut_positions(size, bins)
        ],
    )

    def build_score_struct(bins: int) -> Column:
        cut_points = {
            metric: get_cut_points(distribution, bins)
            for (_, metric), distribution in order_stats.items()
        }
        scores = build_score_columns(cut_points, Rules(score_bins=bins))
        return struct(lit(bins), scores["r_score"], scores["rfm_total"])

    def build_segment_struct(rule_set_id: int, rules: Rules) -> Column:
        segment = when(
            col("bins") == rules.score_bins,
            assign_segment(col("rfm_total"), col("r_score"), rules),
        )
        return struct(lit(rule_set_id), lit(rules.alert_pct), segment)

    # Segments depend only on r_score and rfm_total, so pre-aggregate by them before applying the rule sets.
    score_counts = (
        metrics.select(array(*map(build_score_struct, bin_counts)).alias("scores"))
        .selectExpr(
            "inline(CAST(scores AS array<struct<bins int, r_score int, rfm_total int>>))"
        )
        .groupBy("bins", "r_score", "rfm_total")
        .count()
    )
    segment_structs = array(
        *[build_segment_struct(*rule_set) for rule_set in rule_sets.items()]
    ).cast("array<struct<rule_set_id bigint, alert_pct int, segment string>>")
    segment_stats = (
        score_counts.select("*", inline(segment_structs))
        .filter("segment IS NOT NULL")
        .groupBy("rule_set_id", "alert_pct", "segment")
        .agg(
            expr("sum(count) AS customers"),
            expr("sum(count * rfm_total) / sum(count) AS avg_total"),
        )
    )
    rule_set_window = Window.partitionBy("rule_set_id")
    total_accounts = F.sum("customers").over(rule_set_window)
    at_risk = expr("sum(if(segment = 'AT_RISK', customers, 0))").over(rule_set_window)
    return segment_stats.select(
        "rule_set_id",
        "segment",
        "customers",
        percent(col("customers"), total_accounts).alias("pct"),
        "avg_total",
        exceeds_share(at_risk, total_accounts, col("alert_pct")).alias("alert"),
    )
