"""Tests for shuffle volume and partition sizes on large feeds. All records are synthetic."""

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tallyhouse.operators import cleaning, dedup, feed_health, joins
from tallyhouse.operators.constraints import TableSpec
from tallyhouse.streaming import ingest, ordering
from tests.builders import (
    build_input_df,
    raw_transaction,
    collect_sorted_rows,
    spark_settings,
)

RECORD_COUNT = 6000


@pytest.fixture(autouse=True)
def as_on_large_data(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4096)
    with spark_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """Return a feed where each block of 50 records starts with a reject, then a duplicate ID with a valid amount."""
    records = [
        raw_transaction(f"T{n - (n % 50 == 1)}", amount="-10.00" if n % 50 else None)
        for n in range(RECORD_COUNT)
    ]
    path = str(tmp_path_factory.mktemp("feed") / "records")
    build_input_df(spark, "raw_transactions", records).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def count_shuffled_rows(df) -> int:
    """Execute ``df`` and return the total shuffle records written by its physical plan."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def get_max_partition_rows(df) -> int:
    """Return the row count of the largest partition of ``df``."""
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize(
    "key_count, most_passing", [(0, 0), (1000, 1100), (6400, 12_000), (6401, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_fill_ratio(
    spark, key_count, most_passing
):
    df = spark.range(20_000).selectExpr("id", "string(nullif(id, 7)) AS k")
    bloom_filter = joins.KeyBloomFilter(df.filter(df.id < key_count).select("k"))
    matched = collect_sorted_rows(bloom_filter.passing(df), "id")
    unmatched = collect_sorted_rows(bloom_filter.others(df), "id")
    assert (
        matched[:key_count] == [(n,) for n in range(key_count)]
        and len(matched) <= most_passing
    )
    assert sorted(matched + unmatched) == collect_sorted_rows(df, "id")


def test_deduplication_avoids_shuffling_records_with_unique_ids(feed):
    deduplicated_df = dedup.drop_duplicate_records(
        feed, dedup.find_duplicate_keys(feed)
    )
    assert count_shuffled_rows(deduplicated_df) < RECORD_COUNT / 10
    assert collect_sorted_rows(deduplicated_df, "ingest_seq", "copies") == [
        (n, 1 if n % 50 else 2) for n in range(RECORD_COUNT) if n % 50 != 1
    ]


def test_batch_over_broadcast_limit_does_not_require_key_buckets(
    spark, warehouse, tmp_path
):
    table = warehouse.table(TableSpec("numbers", {"id": "bigint"}, key=("id",)))
    table.replace(spark.range(10_000))
    batch_df = spark.range(9500, 10_500).selectExpr("int(id) AS id")
    assert 500 <= table.keys_for(batch_df, ["id"]).count() < 600
    assert collect_sorted_rows(table.insert_new(batch_df)) == [
        (n,) for n in range(10_000, 10_500)
    ]
    assert not list(tmp_path.rglob("numbers_by_id"))


@pytest.mark.parametrize(
    "report", [feed_health.conflicting_duplicates, feed_health.recoverable_rejects]
)
def test_duplicate_reports_shuffle_few_non_duplicate_rows(feed, report):
    report_df = report(feed)
    assert count_shuffled_rows(report_df) < RECORD_COUNT / 10
    assert collect_sorted_rows(report_df, "transaction_id") == sorted(
        (f"T{n}",) for n in range(0, RECORD_COUNT, 50)
    )


def test_hot_key_conflicts_are_distributed_across_partitions(feed, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 200)
    conflicts_df = feed_health.conflicting_duplicates(
        feed.withColumn("transaction_id", col("account_id"))
    )
    expected = [(n, 1, "A", 0, "amount", True) for n in range(RECORD_COUNT) if n % 50]
    assert (
        collect_sorted_rows(conflicts_df) == expected
        and get_max_partition_rows(conflicts_df) < RECORD_COUNT / 5
    )


def test_deduplication_scales_partitions_with_input_and_avoids_pre_shuffle_sort(
    feed, monkeypatch, capsys
):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 200)
    deduplicated_df = dedup.deduplicate_with_counts(feed)
    deduplicated_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert (
        "Sort" not in pre_shuffle_plan and get_max_partition_rows(deduplicated_df) < 300
    )
    assert collect_sorted_rows(deduplicated_df, "ingest_seq", "copies") == [
        (n, 1 if n % 50 else 2) for n in range(RECORD_COUNT) if n % 50 != 1
    ]


@pytest.mark.parametrize("hot_id", ["'resent'", "NULL"])
def test_hot_key_duplicates_are_aggregated_before_shuffle(feed, monkeypatch, hot_id):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 1000)
    skewed_df = feed.withColumn(
        "transaction_id", expr(f"if(ingest_seq < 100, string(ingest_seq), {hot_id})")
    )
    deduplicated_df = dedup.deduplicate_with_counts(skewed_df)
    assert count_shuffled_rows(deduplicated_df) == 101
    assert collect_sorted_rows(deduplicated_df, "ingest_seq", "copies") == [
        *((n, 1) for n in range(100)),
        (100, RECORD_COUNT - 100),
    ]
    duplicate_keys_df = dedup.find_duplicate_keys(
        skewed_df, is_known=skewed_df.filter("ingest_seq IN (5, 500)")
    )
    assert collect_sorted_rows(
        duplicate_keys_df, "first_seq", "copies", "is_known"
    ) == [(5, 1, True), (100, RECORD_COUNT - 100, True)]


def test_micro_batch_uses_one_bloom_filter_for_stored_and_seen_ids(
    feed, warehouse, tmp_path, monkeypatch
):
    def materialize_spy(blocks):
        materialize_calls.append(blocks)
        return original_materialize(blocks)

    materialize_calls = []
    original_materialize = joins.materialize
    monkeypatch.setattr(joins, "materialize", materialize_spy)
    redelivered_df = feed.filter("ingest_seq IN (1, 2)").withColumn(
        "ingest_seq", col("ingest_seq") + RECORD_COUNT
    )
    records_df = feed.filter("ingest_seq < 1000").union(redelivered_df)
    ordering.replay_records(
        records_df, ingest.start_transaction_load, warehouse, arrivals=2
    )
    assert len(materialize_calls) == 1 and not list(
        tmp_path.rglob("*_by_transaction_id")
    )
    assert collect_sorted_rows(warehouse.transactions.read(), "ingest_seq") == [
        (n,) for n in range(1000) if n % 50 > 1
    ]


def test_replayed_batch_from_single_file_is_split_across_partitions(
    spark, feed, warehouse, monkeypatch
):
    def start_query(stream_df, target):
        return ordering.start_ordered_stream(
            stream_df,
            "sized",
            target,
            lambda batch_df, _: max_partition_sizes.append(
                get_max_partition_rows(batch_df)
            ),
        )

    max_partition_sizes = []
    monkeypatch.setattr(ordering, "RECORDS_PER_FILE", 500)
    with spark_settings(spark, {"spark.sql.files.minPartitionNum": "12"}):
        ordering.replay_records(feed, start_query, warehouse, arrivals=2)
    assert max_partition_sizes == [500, 500]


def test_reject_detection_avoids_shuffling_ids_without_rejects(feed):
    invalid_duplicate_df = feed.filter("ingest_seq = 2").withColumns(
        {"ingest_seq": lit(RECORD_COUNT), "amount": lit("N/A")}
    )
    rejects_df = cleaning.get_deduplicated_rejects(feed.union(invalid_duplicate_df))
    assert count_shuffled_rows(rejects_df) < RECORD_COUNT / 10
    assert collect_sorted_rows(rejects_df, "ingest_seq", "rejection_reason") == [
        (n, "null_amount") for n in range(0, RECORD_COUNT, 50)
    ]


def test_cleaning_scales_partitions_with_input_and_avoids_pre_shuffle_sort(
    feed, monkeypatch, capsys
):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 200)
    clean_df = cleaning.get_clean_rows(
        cleaning.deduplicate_and_validate(feed), "ingest_seq"
    )
    clean_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Sort" not in pre_shuffle_plan and get_max_partition_rows(clean_df) < 300
    assert collect_sorted_rows(clean_df, "ingest_seq") == [
        (n,) for n in range(RECORD_COUNT) if n % 50 > 1
    ]


def test_cleaning_shuffles_only_first_record_of_null_hot_key(feed, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 1000)
    skewed_df = feed.withColumn(
        "transaction_id", expr("if(ingest_seq < 100, string(ingest_seq), NULL)")
    )
    validated_df = cleaning.deduplicate_and_validate(skewed_df)
    assert count_shuffled_rows(validated_df) == 101 and collect_sorted_rows(
        validated_df, "ingest_seq"
    ) == [(n,) for n in range(101)]
