"""Test each query against its reference SQL on sample, edge-case and empty tables, and with broadcasts disabled."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.errors import EmptySourceError
from tallyhouse.operators import joins
from tallyhouse.plans.reports import REPORTS, build_report
from tallyhouse.plans.rescoring import rescore_weeks
from tallyhouse.plans.segmentation import refresh_scores
from tallyhouse.queries.catalog import get_all_queries, get_reference_sql
from tallyhouse.queries.shared import PERIOD, create_warehouse
from tests.awkward_tables import TABLES, write_tables
from tests.builders import spark_settings
from tests.comparison import assert_matches_sql

QUERIES = get_all_queries()
QUERIES_REQUIRING_SOURCE = {
    "read_transactions_csv",
    "inbox_load_job",
    "transaction_etl_job",
    "load_customers",
    "customer_segmentation_job",
    "raw_to_dashboard_job",
}

for_each_query = pytest.mark.parametrize("name", QUERIES)


def assert_query_result(result_df, name, data_dir):
    if sql := get_reference_sql(QUERIES[name]):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        assert all(
            value == value for row in result_df.collect() for value in row
        ), "the result holds NaN"


def validate_plan(df):
    assert not re.search(
        "Python|InPandas|Cartesian|NestedLoop",
        df._jdf.queryExecution().executedPlan().toString(),
    )
    return df


def check_selected_queries(request, spark, data_dir):
    """Validate the queries whose tests use the calling fixture, concurrently because each leaves most cores idle.

    Returns a completed future per query name; ``result()`` returns the query's DataFrame or re-raises its exception.
    """

    def run_and_validate(name):
        result_df = QUERIES[name](spark, data_dir)
        assert_query_result(result_df, name, data_dir)
        return result_df

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_and_validate, name) for name in query_names}


@pytest.fixture(scope="module")
def on_the_samples(request, spark, sample_tables):
    """Validate queries on the sample tables, including intermediate plans that do not appear in the final plan."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    get_writer = dataframe_cls.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            lambda df: original_checkpoint(validate_plan(df)),
        )
        patch.setattr(
            dataframe_cls, "write", property(lambda df: get_writer(validate_plan(df)))
        )
        return check_selected_queries(request, spark, sample_tables)


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_tables):
    with spark_settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        return check_selected_queries(request, spark, awkward_tables)


@pytest.fixture(scope="module")
def without_broadcasts(request, spark, small_tables):
    with pytest.MonkeyPatch.context() as patch, spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(joins, "BROADCAST_BYTES", 0)
        patch.setattr(joins, "HOT_KEY_ROWS", 5)
        return check_selected_queries(request, spark, small_tables)


@pytest.fixture(scope="module")
def on_no_rows(request, spark, tmp_path_factory):
    tables = {**dict.fromkeys(TABLES, []), "rule_sets": TABLES["rule_sets"]}
    return check_selected_queries(
        request,
        spark,
        write_tables(spark, str(tmp_path_factory.mktemp("empty")), tables),
    )


@for_each_query
def test_query_on_sample_tables(on_the_samples, name):
    validate_plan(on_the_samples[name].result())


@for_each_query
def test_query_on_edge_cases_in_non_utc_time_zone(on_awkward_rows, name):
    on_awkward_rows[name].result()


@for_each_query
def test_query_with_salted_joins(without_broadcasts, name):
    without_broadcasts[name].result()


@for_each_query
def test_query_on_empty_tables(on_no_rows, name):
    if name in QUERIES_REQUIRING_SOURCE:
        with pytest.raises(EmptySourceError):
            on_no_rows[name].result()
    else:
        on_no_rows[name].result()


@pytest.fixture(scope="module")
def scored_warehouse(spark, small_tables):
    warehouse = create_warehouse(spark, small_tables, "transactions", "customers")
    refresh_scores(warehouse)
    rescore_weeks(warehouse, *PERIOD)
    return warehouse


@pytest.mark.parametrize("name", REPORTS)
def test_warehouse_report_matches_query_with_same_name(
    scored_warehouse, small_tables, name
):
    assert_query_result(build_report(name, scored_warehouse), name, small_tables)
