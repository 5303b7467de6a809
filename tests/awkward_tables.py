"""Small synthetic input tables in which nearly every row is an edge case. The malformed text is intentional."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import SparkSession

from tests.builders import (
    HEADER,
    NOON,
    build_inbox_lines,
    build_input_df,
    profile,
    raw_transaction,
    raw_profile,
    spark_settings,
    stored,
)

WEEK = timedelta(days=7)
MULTILINE_NOTE = 'a, "quoted" \\ note\r\nover\ntwo lines\r'
EDGE_CASE_LINES = [
    'T1,"a,""b""",NA,"",x\r',
    "\r",
    "",
    ",,,,,,",
    ",,,,,,,",
    'a"b',
    '"a"b',
    " ",
]

RAW_TRANSACTIONS = [
    raw_transaction("rejected-first", amount=None),
    raw_transaction("rejected-first"),
    raw_transaction("rejected-first", delivery_id=2, amount="5000"),
    raw_transaction(
        None,
        transaction_type=None,
        transaction_date="x",
        amount="NaN",
        merchant_category=MULTILINE_NOTE,
    ),
    raw_transaction(None),
    raw_transaction(
        "", account_id="", merchant_category="", transaction_type="\x1f fee\u2003"
    ),
    raw_transaction(
        "NaN", account_id="null", merchant_category="N/A", amount=" 4999.995 "
    ),
    raw_transaction(
        "empty-fields", transaction_date="", merchant_category="", status=""
    ),
    raw_transaction(
        "ambiguous",
        account_id="B",
        transaction_date="03/07/2024",
        amount="1e2",
        merchant_category=MULTILINE_NOTE,
    ),
    raw_transaction(
        "ancient", account_id="C", transaction_date="1/1/0001", amount="+.5"
    ),
    raw_transaction(
        "far",
        account_id="D",
        transaction_date="12/31/9999",
        amount="9999999999999999.99",
    ),
    raw_transaction("misspelt", account_id=" b\t"),
    raw_transaction(
        "S0", account_id="other", merchant_category=None, status="REVERSED"
    ),
    raw_transaction("settled", delivery_id=2, status="PENDING"),
    raw_transaction("too-late", delivery_id=2, status="PENDING"),
    raw_transaction("final-before-pending", delivery_id=2),
    raw_transaction("final-before-pending", delivery_id=2, status="PENDING"),
    raw_transaction(
        "refuses-its-file",
        delivery_id=4,
        status="completed",
        amount="-7000",
        account_id=None,
    ),
    raw_transaction("in-refused-file", delivery_id=4),
    raw_transaction("in-refused-file", delivery_id=9, account_id="new", amount="0"),
    raw_transaction("settled", delivery_id=9, status="FAILED", received_at=NOON + WEEK),
    raw_transaction(
        "too-late", delivery_id=9, received_at=NOON + WEEK + timedelta(microseconds=1)
    ),
    raw_transaction(
        "open",
        delivery_id=9,
        status="PENDING",
        received_at=NOON + WEEK + timedelta(hours=13),
    ),
    raw_transaction("rejected-first", delivery_id=9, transaction_type="debit"),
    raw_transaction(None, delivery_id=10, amount="9000"),
]

STORED_TRANSACTIONS = [
    stored("A", "100", 200),
    stored("A", "-300", 61),
    stored("A", "0", 0, merchant_category=None),
    stored("B", "-2500", 60),
    stored("B", "-2500", 60),
    stored(
        "B",
        "5000",
        -5,
        transaction_type="CREDIT",
        merchant_category="PAYROLL",
        loaded_at=None,
    ),
    stored("a", "-9999999999999999.99", 30, status="FAILED"),
    stored("", "10.01", 29),
    stored("", "10.02", 150, merchant_category=""),
    stored("é", "0", 100, merchant_category="FREE"),
    stored("pending-only", "-4999.99", 3, status="PENDING"),
    *[
        stored(
            f"quiet-{n}", "-4.95", 91, transaction_type="FEE", merchant_category="FEES"
        )
        for n in range(3)
    ],
]

TABLES = {
    "raw_transactions": RAW_TRANSACTIONS,
    "stored_transactions": STORED_TRANSACTIONS,
    "deliveries": [
        {
            "delivery_id": n,
            "source_system": "cards",
            "file_name": f"{n}.csv",
            "received_at": NOON,
        }
        for n in range(1, 6)
    ],
    "stored_customers": [
        profile("A", full_name=MULTILINE_NOTE, province="Île/01=x%"),
        profile(
            "B",
            full_name="",
            province="",
            account_type="BUSINESS",
            customer_since=date(2024, 3, 31),
        ),
        profile("", full_name=" NA ", province="01"),
        profile("quiet-0"),
        profile("pending-only"),
        profile("never-active", customer_since=date(2024, 7, 1)),
    ],
    "raw_customers": [
        raw_profile("A", full_name=MULTILINE_NOTE, age="018"),
        raw_profile("B", age="100"),
        raw_profile("B", age="101"),
        raw_profile("quiet-0"),
        raw_profile("quiet-0"),
        raw_profile("quiet-1", age="9" * 40),
        raw_profile("", full_name="", province="NA"),
        raw_profile("new", customer_since="0001-01-01"),
        raw_profile("unpadded", customer_since="2020-1-15", age=" 40"),
        raw_profile("lower", account_type="savings", age="-0"),
        dict.fromkeys(raw_profile(None)),
    ],
    "inbox_lines": build_inbox_lines(
        {
            "good.csv": [f"\ufeff{HEADER}\r", *EDGE_CASE_LINES],
            "shuffled.csv": [
                ",".join(reversed(HEADER.split(","))),
                "s,m,t,$5,d,a,id",
                "s,m,t, 1e3 ",
            ],
            "agency-b.csv": [
                HEADER,
                "I1,A,2024-06-01,2,FEE,,FAILED",
                "S0,A,2024-06-01,3,FEE,,FAILED",
            ],
            "agency-a.csv": [
                HEADER,
                'I1,"x',
                "I1,A,1/6/2024,-5e3,fee,NA,PENDING",
                "I2,A,2024-06-01,NaN,FEE,,FAILED",
            ],
            "header-only.csv": [HEADER],
            "repeated-name.csv": [f"{HEADER},amount,NA", "1,2,3,4,5,6,7,text"],
            "no-amount.csv": ["status,total", "x,y", '"x'],
            "blank-header.csv": ["", HEADER],
        }
    ),
    "rule_sets": [
        {
            "rule_set_id": rule_set_id,
            "allowed_types": types,
            "month_first": rule_set_id == 2,
            "flag_threshold": Decimal("100.00"),
            "score_bins": bins,
            "high_value_min": 3 * bins - 1,
            "new_customer_min": 2 * bins,
            "at_risk_min": 4,
            "alert_pct": 50,
        }
        for rule_set_id, types, bins in [
            (1, ["DEBIT"], 3),
            (2, ["DEBIT", "FEE"], 10),
            (3, [], 1),
        ]
    ],
}


def write_tables(
    spark: SparkSession, output_dir: str, tables: dict[str, list[dict]]
) -> str:
    """Write each table as a multi-file Parquet directory, so tests cannot rely on the input row order."""
    with spark_settings(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ):
        for name, rows in tables.items():
            build_input_df(spark, name, rows).repartition(3).write.parquet(
                f"{output_dir}/{name}.parquet"
            )
    return output_dir
