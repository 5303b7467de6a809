"""Reports on stored transactions.

Reports that join or window by account first aggregate transactions per account, or per account and day, month or
category. Partial aggregation runs before the shuffle, which avoids skew even if one account has a third of all rows.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    last_day,
    lead,
    lit,
    row_number,
    sequence,
    trunc,
    try_divide,
    unix_date,
    when,
)

from tallyhouse.domain import SEGMENTS
from tallyhouse.functions.numbers import is_large_amount, money_total, percent
from tallyhouse.operators import rfm
from tallyhouse.operators.constraints import find_orphans
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import add_running_totals
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.scratch import materialize


def add_large_amount_flag(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Set ``is_flagged`` by comparing the amount with the flag threshold."""
    return transactions.withColumn(
        "is_flagged", is_large_amount("amount", rules.flag_threshold).cast("int")
    )


def flagged_transactions(transactions: DataFrame) -> DataFrame:
    """Return flagged transactions of any status for compliance review."""
    return transactions.filter("is_flagged = 1").select(
        "transaction_id", "account_id", "amount", "transaction_date"
    )


def counts_by_type(transactions: DataFrame) -> DataFrame:
    """Count rows and flagged rows per transaction type, and add the overall row count."""
    counts = transactions.groupBy("transaction_type").agg(
        expr("count(*) AS count"), expr("count_if(is_flagged = 1) AS flagged")
    )
    return counts.withColumn("total_rows", F.sum("count").over(Window.partitionBy()))


def find_accounts_without_profile(
    transactions: DataFrame, customers: DataFrame, incoming_customers: DataFrame
) -> DataFrame:
    """Find scored accounts with no customer profile, and indicate whether they appear in the next customer file.

    These accounts are missing from every report that inner-joins to customers.
    """
    incoming_ids = (
        incoming_customers.select("account_id")
        .distinct()
        .withColumn("announced", lit(True))
    )
    return (
        find_orphans(rfm.account_totals(transactions), customers, ["account_id"])
        .join(incoming_ids, "account_id", "left")
        .select(
            "account_id",
            "frequency",
            "last_date",
            isnotnull("announced").alias("in_next_file"),
        )
    )


def unscored_customers(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customers with no completed transaction, with the count and latest date of their other transactions."""
    account_stats = transactions.groupBy("account_id").agg(
        expr("bool_or(status = 'COMPLETED') AS is_scored"),
        expr("count(*) AS other_rows"),
        expr("max(transaction_date) AS last_attempt"),
    )
    return (
        customers.join(account_stats, "account_id", "left")
        .filter("is_scored IS NOT TRUE")
        .select(
            "account_id",
            "province",
            "account_type",
            "customer_since",
            "other_rows",
            "last_attempt",
        )
        .fillna({"other_rows": 0})
    )


def build_account_overview(
    transactions: DataFrame,
    customers: DataFrame,
    scores: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the profile, segment and transaction totals (all statuses) of every account in any of the three tables."""
    totals = transactions.groupBy("account_id").agg(
        count("*").alias("row_count"),
        F.sum("amount").alias("net_amount"),
        count_if(is_large_amount("amount", rules.flag_threshold)).alias("flagged_rows"),
        F.max("transaction_date").alias("last_date"),
    )
    return (
        customers.select("account_id", "province", "account_type")
        .join(scores.select("account_id", "rfm_total", "segment"), "account_id", "full")
        .join(totals, "account_id", "full")
        .fillna({"row_count": 0, "flagged_rows": 0})
        .withColumn("net_amount", money_total(col("net_amount")))
    )


def activity_cube(
    transactions: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a cube of completed activity by province, account type and month. Rolled-up dimensions are null.

    An account has one province and one type, so exact distinct counts are additive across both. Across months it is
    counted in its first month only. The cube can therefore use a small pre-aggregated table instead of the transactions.
    """
    monthly_totals = (
        rfm.filter_completed(transactions)
        .groupBy("account_id", trunc("transaction_date", "month").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            F.sum(F.abs("amount")).alias("total_spend"),
            F.sum("amount").alias("net_amount"),
            count_if(is_large_amount("amount", rules.flag_threshold)).alias("flagged"),
        )
    )
    dimensions = ("province", "account_type", "month_start")
    base_aggregates = (
        monthly_totals.withColumn(
            "month_no",
            row_number().over(Window.partitionBy("account_id").orderBy("month_start")),
        )
        .join(customers, "account_id")
        .groupBy(*dimensions)
        .agg(
            expr("count(*) AS accounts"),
            expr("count_if(month_no = 1) AS first_seen"),
            *[
                F.sum(name).alias(name)
                for name in ("row_count", "total_spend", "net_amount", "flagged")
            ],
        )
    )
    return base_aggregates.cube(*dimensions).agg(
        F.sum("row_count").alias("row_count"),
        expr(
            "if(grouping(month_start) = 1, sum(first_seen), sum(accounts)) AS active_accounts"
        ),
        money_total(F.sum("total_spend")).alias("total_spend"),
        money_total(F.sum("net_amount")).alias("net_amount"),
        F.sum("flagged").alias("flagged"),
    )


def spend_concentration(transactions: DataFrame) -> DataFrame:
    """Rank accounts by spend, with cumulative percentages of accounts and spend. Tied accounts get the same values."""
    account_spend = materialize(
        rfm.account_totals(transactions).select("account_id", "total_spend")
    )
    account_count, overall_spend = account_spend.agg(
        count("*"), money_total(F.sum("total_spend"))
    ).first()
    spend_ranks = add_running_totals(
        account_spend.groupBy("total_spend").agg(count("*").alias("tied")),
        [desc("total_spend")],
        {
            "accounts_so_far": col("tied"),
            "spend_so_far": money_total(col("total_spend") * col("tied")),
        },
    ).select(
        "total_spend",
        expr("accounts_so_far - tied + 1 AS spend_rank"),
        percent(col("accounts_so_far"), lit(account_count)).alias("accounts_pct"),
        percent(col("spend_so_far") * 100, lit(overall_spend * 100)).alias("spend_pct"),
    )
    ranked = lookup_join(
        account_spend, materialize(spend_ranks), ["total_spend"], row_id="account_id"
    )
    return ranked.select("account_id", *spend_ranks.columns)


def flagged_by_segment(
    transactions: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize total and flagged transactions of any status per segment and province, in a single scan."""
    is_large = is_large_amount("amount", rules.flag_threshold)
    account_totals = transactions.groupBy("account_id").agg(
        expr("max(transaction_date) FILTER (WHERE status = 'COMPLETED') AS last_date"),
        expr("sum(1) FILTER (WHERE status = 'COMPLETED') AS frequency"),
        expr("sum(abs(amount)) FILTER (WHERE status = 'COMPLETED') AS total_spend"),
        count("*").alias("all_rows"),
        count_if(is_large).alias("large_rows"),
        F.sum(when(is_large, F.abs("amount"))).alias("large_amount"),
    )
    # Accounts with no completed transaction have null metrics, which do not affect the score cut points.
    scored = rfm.score_metrics(
        materialize(rfm.add_rfm_metrics(account_totals, rules.as_of)), rules
    )
    return (
        scored.join(customers, "account_id", "left")
        .withColumn("segment", expr("if(frequency IS NULL, 'UNSCORED', segment)"))
        .fillna({"province": "UNKNOWN"})
        .groupBy("segment", "province")
        .agg(
            F.sum("all_rows").alias("row_count"),
            F.sum("large_rows").alias("flagged_rows"),
            expr("count_if(large_rows > 0) AS flagged_accounts"),
            money_total(F.sum("large_amount")).alias("flagged_amount"),
        )
    )


def split_amount_alerts(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect possible structuring: days when an account's unflagged amounts in one direction total a reportable sum."""
    unflagged = rfm.filter_completed(transactions).filter(
        (col("amount") != 0) & ~is_large_amount("amount", rules.flag_threshold)
    )
    return (
        unflagged.groupBy(
            "account_id",
            "transaction_date",
            expr("if(amount > 0, 'IN', 'OUT')").alias("direction"),
        )
        .agg(
            count("*").alias("row_count"),
            F.sum(F.abs("amount")).alias("total_amount"),
            F.max(F.abs("amount")).alias("largest_amount"),
        )
        .filter(col("total_amount") >= rules.flag_threshold)
    )


def duplicate_charges(transactions: DataFrame) -> DataFrame:
    """Find completed charges that differ only by ID, which deduplication by ID cannot catch.

    ``excess_amount`` is the refund due if only one of the charges was intended.
    """
    return (
        rfm.filter_completed(transactions)
        .filter("amount < 0")
        .groupBy(
            "account_id",
            "transaction_date",
            "transaction_type",
            "merchant_category",
            "amount",
        )
        .agg(count("*").alias("charges"))
        .filter("charges > 1")
        .withColumn("excess_amount", money_total(expr("amount * (1 - charges)")))
    )


def segment_category_mix(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down each segment's spend by category. A ``lift`` above 1 means a larger share than in the whole portfolio."""
    category_totals = materialize(
        rfm.filter_completed(transactions)
        .groupBy("account_id", "merchant_category")
        .agg(*rfm.activity_total_aggs())
    )
    metrics = rfm.add_rfm_metrics(
        category_totals.groupBy("account_id").agg(*rfm.combined_total_aggs()),
        rules.as_of,
    )
    segments = rfm.score_metrics(materialize(metrics), rules).select(
        "account_id", "segment"
    )
    category_mix = materialize(
        lookup_join(
            category_totals, segments, ["account_id"], row_id="merchant_category"
        )
        .groupBy("segment", "merchant_category")
        .agg(
            F.sum("frequency").alias("row_count"),
            count("*").alias("accounts"),
            money_total(F.sum("total_spend")).alias("total_spend"),
        )
    )
    # Categories are free text (unbounded cardinality), so collect only the few segment totals and partition the
    # window by category, which leaves at most one row per segment in each partition.
    segment_spend = dict(category_mix.groupBy("segment").sum("total_spend").collect())
    segment_spend_map = create_map(
        *[
            lit(value)
            for name in SEGMENTS
            for value in (name, segment_spend.get(name, 0))
        ]
    )
    category_spend = F.sum("total_spend").over(Window.partitionBy("merchant_category"))
    segment_pct = percent(col("total_spend"), segment_spend_map[col("segment")])
    lift = try_divide(
        segment_pct, percent(category_spend, lit(sum(segment_spend.values())))
    )
    return category_mix.withColumns({"segment_pct": segment_pct, "lift": lift})


def compute_cohort_activity(
    transactions: DataFrame, customers: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute monthly active accounts and spend for each signup-month cohort over a period.

    ``first_month`` and ``last_month`` are the inclusive bounds of the period, each given as the first day of the month.
    """
    account_cohorts = customers.select(
        "account_id", trunc("customer_since", "month").alias("cohort_month")
    )
    transaction_date = col("transaction_date")
    cohort_activity = (
        rfm.filter_completed(transactions)
        .filter(
            (transaction_date >= first_month)
            & (transaction_date <= last_day(lit(last_month)))
        )
        .groupBy("account_id", trunc(transaction_date, "month").alias("activity_month"))
        .agg(F.sum(F.abs("amount")).alias("spend"))
        .join(account_cohorts, "account_id")
        .groupBy("cohort_month", "activity_month")
        .agg(count("*").alias("active_accounts"), F.sum("spend").alias("total_spend"))
    )
    months = sequence(lit(first_month), lit(last_month), expr("INTERVAL 1 MONTH"))
    date_spine = (
        account_cohorts.groupBy("cohort_month")
        .agg(count("*").alias("cohort_size"))
        .withColumn("activity_month", explode(months))
        .filter("activity_month >= cohort_month")
    )
    return (
        date_spine.join(cohort_activity, ["cohort_month", "activity_month"], "left")
        .fillna({"active_accounts": 0})
        .withColumn("total_spend", money_total(col("total_spend")))
        .withColumn("active_pct", percent(col("active_accounts"), col("cohort_size")))
    )


def inactivity_spells(
    transactions: DataFrame, as_of: date, longer_than_days: int = 60
) -> DataFrame:
    """Find activity gaps exceeding ``longer_than_days``. ``returned_on`` is null if the gap is ongoing at ``as_of``."""
    active_days = (
        rfm.filter_completed(transactions)
        .filter(col("transaction_date") <= as_of)
        .select("account_id", col("transaction_date").alias("last_active"))
        .distinct()
    )
    next_active_day = lead("last_active").over(
        Window.partitionBy("account_id").orderBy("last_active")
    )
    return (
        active_days.withColumn("returned_on", next_active_day)
        .withColumn(
            "gap_days", datediff(coalesce("returned_on", lit(as_of)), "last_active")
        )
        .filter(col("gap_days") > longer_than_days)
    )


def daily_flow(transactions: DataFrame) -> DataFrame:
    """Compute net flow, its running total, and rolling 30-calendar-day activity per account and active day."""
    daily_totals = (
        rfm.filter_completed(transactions)
        .groupBy("account_id", "transaction_date")
        .agg(
            expr("count(*) AS row_count"),
            expr("sum(amount) AS net_amount"),
            expr("sum(abs(amount)) AS spend"),
        )
        .withColumn("day_no", unix_date("transaction_date"))
    )
    account_window = Window.partitionBy("account_id").orderBy("day_no")
    # Spark recomputes a sliding frame for every row but sums an expanding frame incrementally, so subtracting two
    # cumulative sums is cheaper.
    cumulative_window = account_window.rangeBetween(Window.unboundedPreceding, 0)
    lagged_window = account_window.rangeBetween(Window.unboundedPreceding, -30)
    rows_30d, spend_30d = (
        F.sum(name).over(cumulative_window)
        - coalesce(F.sum(name).over(lagged_window), lit(0))
        for name in ("row_count", "spend")
    )
    return daily_totals.select(
        "account_id",
        "transaction_date",
        "row_count",
        "net_amount",
        money_total(F.sum("net_amount").over(cumulative_window)).alias("running_net"),
        rows_30d.alias("rows_30d"),
        money_total(spend_30d).alias("spend_30d"),
    )
