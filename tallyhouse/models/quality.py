"""Model evaluation metrics on held-out data, stored alongside each model's baseline."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, posexplode

from tallyhouse.operators.constraints import TableSpec
from tallyhouse.scratch import create_small_df
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_QUALITY = TableSpec(
    "model_quality",
    {
        "model": "string",
        "metric": "string",
        "value": "double",
        "baseline": "double",
        "measured_at": "timestamp",
    },
    defaults={"measured_at": "current_timestamp()"},
)


def report_model_metrics(
    warehouse: Warehouse, model_name: str, **metrics: tuple[float | None, ...]
) -> None:
    """Log each metric's ``(model, baseline)`` values and append them to the model quality table."""
    log.info("%s on held-out data (model, baseline): %s", model_name, metrics)
    rows = [(model_name, metric, *values) for metric, values in metrics.items()]
    metrics_df = create_small_df(
        warehouse.spark,
        rows,
        "model string, metric string, value double, baseline double",
    )
    warehouse.table(MODEL_QUALITY).append(metrics_df.coalesce(1))


def compute_roc_auc(
    df: DataFrame, label_col: str, *scores: Column
) -> tuple[float | None, ...]:
    """Compute ROC AUC for each score: the probability that a positive row outranks a negative one, ties counting half.

    Rows are first counted per distinct score, so round continuous scores before passing them in.
    """
    score_counts = (
        df.select(label_col, posexplode(array(*scores)).alias("score_no", "score"))
        .groupBy("score_no", "score")
        .agg(
            count_if(label_col).cast("double").alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
        .withColumn(
            "negatives_so_far",
            F.sum("negatives").over(Window.partitionBy("score_no").orderBy("score")),
        )
    )
    auc = expr(
        "try_divide(sum(positives * (negatives_so_far - negatives / 2)), sum(positives) * sum(negatives))"
    )
    auc_by_index = dict(score_counts.groupBy("score_no").agg(auc).collect())
    return tuple(auc_by_index.get(index) for index in range(len(scores)))
