"""Small corpora for tests. All texts are synthetic."""

import random
import re
from collections.abc import Callable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyhouse.scratch import create_small_df
from tests.builders import spark_settings

SYLLABLES = {
    "aa": "ka ri to mu sen lo pa ne shi da".split(),
    "bb": "strö ung keit ver ich ach pfe zu ber ein".split(),
    "cc": "ва ни сто ру ко ле ма жи дро пе".split(),
}

# Output and intermediate column names used by the operators, with varied casing.
CONFLICTING_COLUMN_NAMES = (
    "row_key row node root label rank words tokens start length piece number slot sequence_id offset "
    "n_words n_tokens kept score predicted lang_pred held_out component_id Host path rule verdict license item_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "12345 #$%",
    "no\u00a0break \u2003em \u0085next  double   triple \n\n \x1cseparator \x00 !nul ",
    "ÉCOLE e\u0301cole İstanbul ΟΔΟΣ 数据 🙂 ▁mark a▁b",
    "it's <|endoftext|> they'll <s> <0x41>",
    " leading and trailing ",
    "x" * 3_000,
]


def prose(seed: int, n_words: int = 120, language: str = "aa") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(f"{language}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


def split_words(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_documents_df(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build a DataFrame with ``doc_id`` and ``text`` columns. Ids default to the row index."""
    return create_small_df(
        spark,
        zip(ids or range(len(texts)), texts, strict=True),
        "doc_id long, text string",
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with those used by the operators."""
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def fetch_sorted_sql_rows(sql: str, data_dir: str, table: str) -> list[tuple]:
    """Run a DuckDB query against one sample table and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(connection.sql(sql).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def splits_skewed_join(
    spark: SparkSession, operator: Callable[[DataFrame], DataFrame], matching_text: str
) -> bool:
    """Return whether ``operator`` keeps the row count and AQE splits its skewed join when half of the ids are null.

    A few input rows contain ``matching_text``.
    """
    docs_df = spark.range(20_000, numPartitions=8).select(
        when(col("id") % 2 == 1, col("id")).alias("doc_id"),
        when(col("id") < 4, matching_text).alias("text"),
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    }
    with spark_settings(spark, skew_join_settings):
        result_df = operator(docs_df)
        return len(result_df.collect()) == 20_000 and "skew=true" in get_physical_plan(
            result_df
        )
