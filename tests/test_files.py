"""Reading delivered CSV files from disk. Their contents are made up, and the damage in them is deliberate."""

import os
import random

import pytest

from tallyhouse.errors import MalformedFileError, EmptySourceError, SchemaDriftError
from tallyhouse.plans import inbox_intake
from tallyhouse.plans.customer_load import replace_customers
from tallyhouse.plans.transaction_etl import (
    MALFORMED_LINES,
    LEDGER,
    run_transaction_etl,
)
from tallyhouse.scratch import create_small_df
from tallyhouse.sources.csv_files import (
    read_customer_file,
    read_lines,
    read_transaction_files,
    write_csv,
)
from tallyhouse.sources.feeds import FileFeed, LineFeed
from tallyhouse.sources.inputs import SCHEMAS
from tallyhouse.sources.tables import CsvTable
from tests.builders import (
    CUSTOMER_HEADER,
    HEADER,
    build_inbox_lines,
    build_input_df,
    collect_sorted_rows,
    spark_settings,
)

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "8192",
    "spark.sql.files.openCostInBytes": "1",
}


def build_numbered_csv(count):
    return "\n".join(
        [HEADER, *[f"{n},A,2024-01-01,1,FEE,X,FAILED" for n in range(1, count + 1)]]
    )


def test_a_missing_or_empty_source_is_an_error(spark, warehouse, tmp_path):
    (tmp_path / "transactions.csv").write_text(HEADER)
    (tmp_path / "customers.csv").write_text(CUSTOMER_HEADER)
    readers = [
        ("transactions.csv", lambda path: FileFeed(path, warehouse)),
        (
            "transactions.csv",
            lambda path: inbox_intake.read_inbox(read_lines(spark, path), warehouse),
        ),
        ("customers.csv", lambda path: read_customer_file(spark, path)),
    ]
    for name, read in readers:
        with pytest.raises(FileNotFoundError):
            read(str(tmp_path / "absent.csv"))
        with pytest.raises(EmptySourceError):
            read(str(tmp_path / name))


def test_quotes_line_breaks_and_missing_words_are_understood(spark, tmp_path):
    path = tmp_path / "day.csv"
    path.write_bytes(
        f'\N{BYTE ORDER MARK}{HEADER}\r\nT1, A ,d,N/A,t,"x, ""y""\nz\\",s\r\nT2,""\r\n'.encode()
    )
    assert collect_sorted_rows(
        read_transaction_files(spark, [str(path)]).drop("file_uri", "ingest_seq")
    ) == [
        ("T1", " A ", "d", None, "t", 'x, "y"\nz\\', "s"),
        ("T2", *[None] * 6),
    ]


def test_a_file_with_another_header_fails_the_read(spark, tmp_path):
    (tmp_path / "day.csv").write_text(
        build_numbered_csv(1).replace("amount", "amount_usd")
    )
    with pytest.raises(SchemaDriftError, match="day.csv has the columns .*amount_usd"):
        read_transaction_files(spark, [str(tmp_path / "day.csv")])


def test_each_file_may_order_its_columns_in_its_own_way(spark, tmp_path):
    def backwards(line):
        return ",".join(reversed(line.split(",")))

    record = "T1,A,d,1,t,m,s"
    customer = "A,Ada,40,ON,2020-01-15,SAVINGS"
    contents = {
        "usual.csv": f"{HEADER}\n{record}",
        "own.csv": f"{backwards(HEADER)}\n{backwards(record)}",
        "void.csv": "",
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text)
    records = read_transaction_files(spark, [str(tmp_path / name) for name in contents])
    assert (
        collect_sorted_rows(records, *HEADER.split(","))
        == [tuple(record.split(","))] * 2
    )

    (tmp_path / "customers.csv").write_text(
        f"{backwards(CUSTOMER_HEADER)}\n{backwards(customer)}"
    )
    assert collect_sorted_rows(
        read_customer_file(spark, str(tmp_path / "customers.csv"))
    ) == [tuple(customer.split(","))]


def test_line_order_survives_when_many_tasks_read_one_file(spark, warehouse, tmp_path):
    path = tmp_path / "big.csv"
    path.write_text(build_numbered_csv(3000))
    with spark_settings(spark, SMALL_SPLITS):
        records = read_transaction_files(spark, [str(path)], multiline=False)
        assert records.rdd.getNumPartitions() > 5
        assert [
            int(key)
            for _, key in collect_sorted_rows(records, "ingest_seq", "transaction_id")
        ] == list(range(1, 3001))
        parsed = inbox_intake.read_inbox(read_lines(spark, str(path)), warehouse)
    assert collect_sorted_rows(parsed, "record_no", "transaction_id") == [
        (n, str(n)) for n in range(1, 3001)
    ]


def replace_line(text, number, replacement):
    lines = text.split("\n")
    return "\n".join([*lines[:number], replacement, *lines[number + 1 :]])


@pytest.mark.parametrize("multiline", [True, False])
def test_a_damaged_file_is_refused_whole_and_every_line_is_counted(
    warehouse, tmp_path, caplog, multiline
):
    cut_off = replace_line(build_numbered_csv(1000), 11, '11,A,2024-01-01,1,FEE,"cut')
    contents = {
        "cut.csv": cut_off,
        "twice.csv": replace_line(cut_off, 20, '20,A,2024-01-01,1,FEE,"again'),
        "wide.csv": replace_line(
            build_numbered_csv(5), 2, "2,A,2024-01-01,1,FEE,X,FAILED,surplus,"
        ),
        "renamed.csv": build_numbered_csv(3).replace("amount", "sum"),
        "bare.csv": HEADER.upper(),
        "void.csv": "",
        "whole.csv": build_numbered_csv(4),
    }
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, text in contents.items():
        (landing / name).write_text(text)
    assert (
        run_transaction_etl(
            FileFeed(str(landing), warehouse, multiline), warehouse
        ).total_rows
        == 4
    )

    shown = "file_name", "outcome", "rows_read", "malformed", "clean", "inserted"
    ledger = collect_sorted_rows(warehouse.table(LEDGER).read(), *shown)
    assert {os.path.basename(name): tuple(entry) for name, *entry in ledger} == {
        "cut.csv": ("DAMAGED", 1000, 1, 999, 0),
        "twice.csv": (
            ("DAMAGED", 991, 1, 990, 0) if multiline else ("DAMAGED", 1000, 2, 998, 0)
        ),
        "wide.csv": ("DAMAGED", 5, 1, 4, 0),
        "renamed.csv": ("BAD_HEADER", 3, None, None, 0),
        "bare.csv": ("BAD_HEADER", 0, None, None, 0),
        "void.csv": ("EMPTY", 0, 0, 0, 0),
        "whole.csv": ("LOADED", 4, 0, 4, 4),
    }
    assert ('11,A,2024-01-01,1,FEE,"cut',) in collect_sorted_rows(
        warehouse.table(MALFORMED_LINES, CsvTable).read(), "line_text"
    )
    assert (
        "cut.csv is DAMAGED" in caplog.text
        and "void.csv is EMPTY" in caplog.text
        and "whole.csv" not in caplog.text
    )


@pytest.mark.parametrize(
    "damage", ['C10,"Cut off', "C10,Ada,40,ON,2020-01-15,SAVINGS,surplus"]
)
def test_many_tasks_read_a_customer_file_and_a_damaged_one_replaces_nothing(
    spark, warehouse, tmp_path, damage
):
    path = tmp_path / "customers.csv"
    whole = "\n".join(
        [CUSTOMER_HEADER, *[f"C{n},Ada,40,ON,2020-01-15,SAVINGS" for n in range(3000)]]
    )
    path.write_text(whole.replace("Ada", '"Ada\n\nExample"'))
    with spark_settings(spark, SMALL_SPLITS):
        assert read_lines(spark, str(path)).rdd.getNumPartitions() > 5
        replace_customers(read_customer_file(spark, str(path)), warehouse)
    path.write_text(replace_line(whole, 11, damage))
    with pytest.raises(
        MalformedFileError, match="1 malformed lines.*customers.csv.*C10"
    ):
        replace_customers(read_customer_file(spark, str(path)), warehouse)
    assert collect_sorted_rows(
        warehouse.customers.read().groupBy("full_name").count()
    ) == [("Ada\n\nExample", 3000)]


def test_any_customer_text_survives_the_trip_through_a_file(spark, tmp_path):
    pick = random.Random(0)
    values = [
        None,
        *(
            "".join(pick.choices('a ,"\\\n\r\t#é', k=pick.randrange(5)))
            for _ in range(300)
        ),
    ]
    records = create_small_df(
        spark, [pick.choices(values, k=6) for _ in range(500)], SCHEMAS["raw_customers"]
    )
    write_csv(records, str(tmp_path / "file"))
    assert collect_sorted_rows(
        read_customer_file(spark, str(tmp_path / "file"))
    ) == collect_sorted_rows(records)


def test_a_file_keeps_its_delivery_id_as_others_arrive(warehouse, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def deliver(name, records, modified):
        (landing / name).write_text(build_numbered_csv(records))
        os.utime(landing / name, (modified, modified))

    def sizes():
        feed = FileFeed(str(landing), warehouse)
        delivery_ids = [
            delivery_id for (delivery_id,) in collect_sorted_rows(feed.deliveries())
        ]
        return dict(feed.read(delivery_ids).groupBy("delivery_id").count().collect())

    deliver("web [2] 100%.csv", 5, modified=1000)
    deliver("cards.csv", 6, modified=2000)
    assert sizes() == {1: 5, 2: 6}
    deliver("atm.csv", 7, modified=500)
    deliver("cards.csv", 8, modified=3000)
    assert sizes() == {1: 5, 3: 7, 4: 8}


INBOX = {
    "good.csv": [HEADER, "T1,A,d,1,t,m,s", 'T2,"cut off'],
    "empty.csv": [HEADER, ""],
    "renamed.csv": [HEADER.upper(), "T3"],
    "dollars.csv": [HEADER, "T4,A,d,$1"],
}


def test_the_inbox_names_unread_files_and_keeps_malformed_text(
    spark, warehouse, caplog
):
    records = inbox_intake.read_inbox(
        build_input_df(spark, "inbox_lines", build_inbox_lines(INBOX)), warehouse
    )
    assert collect_sorted_rows(records, "transaction_id", "malformed_text") == [
        (None, 'T2,"cut off'),
        ("T1", None),
        ("T4", None),
    ]
    assert "empty.csv (EMPTY), renamed.csv (SKIPPED)" in caplog.text
    assert warehouse.table(inbox_intake.FILES).read().count() == len(INBOX)


def test_a_strict_drift_check_fails_naming_every_bad_file(spark, warehouse):
    with pytest.raises(SchemaDriftError) as failure:
        inbox_intake.check_schema_drift(
            build_input_df(spark, "inbox_lines", build_inbox_lines(INBOX)),
            warehouse,
            strict=True,
        )
    assert str(failure.value).endswith(
        "dollars.csv (TYPE_DRIFT), empty.csv (EMPTY), renamed.csv (NAME_DRIFT)"
    )
    assert warehouse.table(inbox_intake.DRIFT).read().count() == len(INBOX)


def test_all_of_very_many_bad_files_are_named(spark, warehouse, caplog):
    files = {f"agency-{number}.csv": ["unknown"] for number in range(150)}
    with pytest.raises(SchemaDriftError, match="150 files"):
        inbox_intake.check_schema_drift(
            build_input_df(spark, "inbox_lines", build_inbox_lines(files)),
            warehouse,
            strict=True,
        )
    assert all(f"{name} (NAME_DRIFT)" in caplog.text for name in files)


def test_named_files_take_effect_in_name_order_and_only_once(spark, warehouse):
    files = {
        name: [HEADER, f"T1,A,2024-01-01,{amount},FEE,X,FAILED"]
        for amount, name in enumerate(["a.csv", "B.csv"])
    }
    feed = LineFeed(
        build_input_df(spark, "inbox_lines", build_inbox_lines(files)), warehouse
    )
    assert run_transaction_etl(feed, warehouse, files_per_step=1).files == {"LOADED": 2}
    assert run_transaction_etl(feed, warehouse).files == {}
    assert collect_sorted_rows(
        warehouse.table(LEDGER).read(), "file_name", "inserted"
    ) == [("B.csv", 1), ("a.csv", 0)]
    assert collect_sorted_rows(warehouse.transactions.read(), "amount") == [(1,)]
