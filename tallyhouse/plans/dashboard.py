"""Dashboard job that publishes the chart datasets for a BI tool from a single snapshot of the scores."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.operators import segment_reports
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.sources.tables import Table
from tallyhouse.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

DATASETS = {
    "segments": "segment string, count bigint, pct double",
    "spend": "segment string, avg_spend double, avg_freq double",
    "scatter": "account_id string, recency_days int, frequency bigint, monetary_avg double, segment string",
    "province": "province string, segment string, count bigint",
    "histogram": "rfm_total int, accounts bigint, mean_total double",
    "summary": """total bigint, high_value bigint, at_risk bigint, dormant bigint,
                  avg_spend double, at_risk_pct double, alert boolean""",
}


def run_dashboard(
    score_table: Table,
    customer_table: Table,
    output_path: str,
    rules: Rules = DEFAULT_RULES,
) -> Row:
    """Write all six datasets under ``output_path`` and return the portfolio summary, logging a warning on an alert.

    The datasets are replaced atomically, so readers never see charts from different versions of the scores.
    """
    spark = score_table.spark
    scores = score_table.read()
    customers = customer_table.read()
    datasets = {
        "segments": segment_reports.segment_share(scores),
        "spend": segment_reports.segment_spend(scores),
        "scatter": segment_reports.get_recency_frequency_points(scores),
        "province": segment_reports.province_segment_counts(scores, customers),
        "histogram": segment_reports.total_histogram(scores, rules),
        "summary": segment_reports.portfolio_summary(scores, rules),
    }
    with VersionedFolder(spark, output_path).writing() as path:
        run_in_parallel(
            spark,
            *[
                partial(df.write.parquet, f"{path}/{name}")
                for name, df in datasets.items()
            ],
        )

    summary = read_dashboard(spark, output_path)["summary"].first()
    if summary.alert:
        log.warning(
            "%s%% of accounts are AT_RISK, above the limit of %s%%",
            summary.at_risk_pct,
            rules.alert_pct,
        )
    return summary


def read_dashboard(spark: SparkSession, output_path: str) -> dict[str, DataFrame]:
    """Read the latest published datasets, keyed by name."""
    path = VersionedFolder(spark, output_path).latest_path()
    return {
        name: spark.read.schema(schema).parquet(f"{path}/{name}")
        for name, schema in DATASETS.items()
    }


def flatten_dashboard_metrics(datasets: dict[str, DataFrame]) -> DataFrame:
    """Unpivot the aggregated metrics into one DataFrame of ``panel``, ``segment``, ``label`` and ``value``."""

    def unpivot_panel(panel: str, segment_expr: str, map_entries: str) -> DataFrame:
        explode_expr = f"explode(CAST(map({map_entries}) AS map<string, double>)) AS (label, value)"
        return datasets[panel].selectExpr(
            f"'{panel}' AS panel", f"{segment_expr} AS segment", explode_expr
        )

    return reduce(
        DataFrame.unionByName,
        [
            unpivot_panel("segments", "segment", "'count', count, 'pct', pct"),
            unpivot_panel(
                "spend", "segment", "'avg_spend', avg_spend, 'avg_freq', avg_freq"
            ),
            unpivot_panel("province", "segment", "province, count"),
            unpivot_panel(
                "histogram", "'ALL'", "string(rfm_total), accounts, 'mean', mean_total"
            ).distinct(),
            unpivot_panel(
                "summary",
                "'ALL'",
                "'total', total, 'avg_spend', avg_spend, 'alert', int(alert)",
            ),
        ],
    )
