"""Test the scalable operators against the global sort, window and standard join they replace."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
)

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.operators import joins
from tallyhouse.operators.cleaning import validate_records, get_rejected_rows
from tallyhouse.operators.dedup import drop_duplicate_records, find_duplicate_keys
from tallyhouse.operators.quantiles import compute_order_statistics
from tallyhouse.operators.ranking import add_running_totals
from tallyhouse.queries import activity, cleaning, scoring
from tallyhouse.queries.shared import read_raw_feed
from tallyhouse.scratch import get_scratch_root, create_small_df, staged
from tests.builders import collect_sorted_rows, spark_settings

LARGE_DATA_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_BROADCAST = {"BROADCAST_BYTES": 0}
SALTED = NO_BROADCAST | {"HOT_KEY_ROWS": 500}


@given(
    st.lists(
        st.floats(min_value=-1e18, max_value=1e18) | st.sampled_from([0.0, 4.95]),
        min_size=1,
        max_size=60,
    )
)
def test_order_statistics_match_sorted_values(spark, values):
    df = create_small_df(spark, [(value,) for value in [*values, None]], "x double")
    distribution = compute_order_statistics(df, ["x"], range)[0, "x"]
    assert [
        distribution.at[position] for position in range(distribution.size)
    ] == sorted(values)


def test_grouped_order_statistics_handle_near_equal_and_tied_values(spark):
    rng = np.random.default_rng(1)
    row_count = 30_000
    columns = {
        "crowded": np.append(
            1000 + np.arange(row_count - 1) * np.spacing(1000.0), 1001
        ),
        "tied": np.where(
            rng.random(row_count) < 1 / 3, 4.95, rng.lognormal(2, 1, row_count)
        ),
    }
    groups = rng.integers(0, 2, row_count) * 2
    df = create_small_df(
        spark,
        zip(groups, *columns.values(), strict=True),
        "g int, crowded double, tied double",
    )
    distributions = compute_order_statistics(
        df, list(columns), lambda n: [1, n // 3, n // 2, n - 2], group="g"
    )
    assert set(distributions) == {(group, name) for group in (0, 2) for name in columns}
    for (group, name), distribution in distributions.items():
        sorted_values = np.sort(columns[name][groups == group])
        assert distribution.size == len(sorted_values) and len(distribution.at) == 4
        assert distribution.at == {
            position: sorted_values[position] for position in distribution.at
        }


def test_order_statistics_reject_infinite_values(spark):
    with pytest.raises(ValueError, match="finite"):
        compute_order_statistics(
            create_small_df(spark, [(1.0,), (float("inf"),)], "x double"), ["x"], range
        )


@pytest.mark.parametrize("group", [(), ("team",)])
def test_running_totals_match_window_when_group_spans_partitions(spark, group):
    df = spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'big' WHEN id % 3 > 0 THEN string(id % 50) END AS team",
        "id % 4 AS points",
    )
    order_by = [desc("points"), asc("id")]
    window = Window.partitionBy(*group).orderBy(*order_by)
    expected_df = df.withColumns(
        {"place": row_number().over(window), "total": F.sum("points").over(window)}
    )
    with spark_settings(spark, LARGE_DATA_CONF):
        totals_df = add_running_totals(
            df, order_by, {"place": lit(1), "total": col("points")}, group
        )
        assert collect_sorted_rows(totals_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "limits", [{}, NO_BROADCAST, SALTED, SALTED | {"_HASH_TABLE_BYTES": 0}]
)
def test_lookup_join_strategies_match_null_safe_join(spark, monkeypatch, how, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(joins, name, limit)
    df = spark.range(6000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 8 WHEN 1 THEN 7 WHEN 2 THEN id % 99 END AS k"
    )
    lookup_df = spark.range(0, 200, 2).selectExpr(
        "nullif(id, 198) AS k", "id * 10 AS v"
    )
    expected_df = df.join(lookup_df, df.k.eqNullSafe(lookup_df.k), how).drop(
        lookup_df.k
    )
    with spark_settings(spark, LARGE_DATA_CONF):
        assert collect_sorted_rows(
            joins.lookup_join(df, lookup_df, ["k"], "id", how)
        ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
@pytest.mark.parametrize("rows_per_key", [None, "count"])
def test_hot_key_is_distributed_across_partitions(
    spark, monkeypatch, hot_key, rows_per_key
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    df = spark.range(30_000).selectExpr("id", f"if(id % 3 = 0, {hot_key}, id) AS k")
    with spark_settings(spark, LARGE_DATA_CONF):
        joined_df = joins.lookup_join(
            df, df.groupBy("k").count(), ["k"], "id", "left", rows_per_key=rows_per_key
        )
        rows_per_partition = dict(
            joined_df.groupBy(spark_partition_id()).agg(count("count")).collect()
        )
    assert max(rows_per_partition.values()) < 30_000 / 5


def test_mismatched_join_key_types_are_rejected_even_on_small_data(spark):
    with pytest.raises(TypeError, match="same type"):
        joins.lookup_join(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"], "id"
        )


def test_broadcast_size_estimate_uses_bytes_not_row_count(spark):
    assert joins.estimate_size_bytes(spark.range(100)) <= 10_000
    for note_expr in ("repeat('x', 10000)", "struct(repeat('x', 10000))"):
        assert (
            joins.estimate_size_bytes(spark.range(2).selectExpr(f"{note_expr} AS note"))
            > 20_000
        )


def test_history_is_prefiltered_only_for_small_batches(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert (
        joins.prefilter_by_batch_keys(
            spark.range(1000), spark.range(995, 1005), ["id"]
        ).count()
        == 5
    )
    assert (
        joins.prefilter_by_batch_keys(
            spark.range(1000), spark.range(995, 2000), ["id"]
        ).count()
        == 1000
    )


def test_parallel_steps_inherit_job_group_and_finish_before_error_is_raised(spark):
    sc, completed = spark.sparkContext, []
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = run_in_parallel(
            spark,
            spark.range(3).count,
            lambda: sc.getLocalProperty("spark.jobGroup.id"),
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(2).count())
        )
    assert (results, completed) == ([3, "nightly"], [2])


def test_duplicates_are_dropped_before_shuffle(spark, small_tables, capsys):
    cleaning.clean_transactions(spark, small_tables).explain()
    after_shuffle, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "Generate" in after_shuffle


def test_reject_filter_is_pushed_below_deduplication_shuffle(
    spark, small_tables, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    raw_df = read_raw_feed(spark, small_tables)
    get_rejected_rows(
        drop_duplicate_records(validate_records(raw_df), find_duplicate_keys(raw_df))
    ).explain()
    after_shuffle, before_shuffle, _ = capsys.readouterr().out.split("Exchange")
    assert (
        "isnull(parsed_date" in before_shuffle
        and "isnull(parsed_date" not in after_shuffle
    )


def test_scoring_prunes_columns_pushes_down_status_filter_and_shuffles_once(
    spark, small_tables, capsys
):
    scoring.rfm_metrics(spark, small_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(status,COMPLETED)" in plan
    assert (
        "struct<account_id:string,transaction_date:date,amount:decimal(18,2),status:string>"
        in plan
    )
    assert plan.count("hashpartitioning") == 1 and "partial_sum" in plan


def test_large_amount_filter_is_pushed_down_to_scan(spark, small_tables, capsys):
    activity.flagged_transactions(spark, small_tables).explain("formatted")
    assert (
        "Or(GreaterThanOrEqual(amount,5000.00),LessThanOrEqual(amount,-5000.00))"
        in capsys.readouterr().out
    )


def test_rejects_are_counted_in_one_scan_without_a_sort(spark, small_tables, capsys):
    cleaning.rejects_by_reason(spark, small_tables).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Sort" not in plan


def test_scores_are_computed_from_metrics_without_a_shuffle(
    spark, small_tables, capsys
):
    scoring.rfm_scores(spark, small_tables).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_staging_writes_under_scratch_root_and_removes_only_its_own_directory(spark):
    with staged(spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staged_df.count() == 3 and get_scratch_root(spark).endswith(
            str(staging_dir.parent)
        )
    assert staging_dir.parent.exists() and not staging_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
