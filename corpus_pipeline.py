"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the directory of the corpus tables. Every stage
except the last is a filter that preserves the input schema and leaves the retained rows unchanged. Null text is treated
as empty, long text is not truncated, nulls in other columns pass through, and empty input produces empty output.
"""

import argparse
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tallyhouse import build_session
from tallyhouse.llm.compression_classifier import fit_quality_model, filter_by_quality
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.language_id import fit_language_model, filter_by_language
from tallyhouse.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tallyhouse.llm.queries import packing_encoder
from tallyhouse.llm.tables import read_table
from tallyhouse.scratch import materialize, staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier. Drops nothing unless both classes have labelled text."""
    return filter_by_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that contain a letter and match one of the corpus languages with probability above 0.5."""
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group and one copy of any repeated row."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token id checksum and its position in a training sequence."""
    chunks = chunk_documents(docs, packing_encoder())
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


@contextmanager
def _run_stages(
    spark: SparkSession, sf_dir: str, stages: list[tuple]
) -> Iterator[DataFrame]:
    """Apply ``stages`` to ``documents`` and yield the result, which is valid only inside the ``with`` block.

    Each stage's output is staged as Parquet in the shared directory, so losing an executor recomputes at most part of
    one stage. A staging table is released as soon as the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for _, stage in stages:
            with stack.pop_all():
                docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        yield docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packing plan from :func:`pack_sequences`."""
    with _run_stages(spark, sf_dir, STAGES) as packing_plan:
        return materialize(packing_plan)


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Filter and pack the documents, then write the assembled sequences with their token ids to a new directory."""
    with _run_stages(spark, sf_dir, STAGES[:-1]) as filtered_docs:
        assemble_sequences(
            pack_chunks(chunk_documents(filtered_docs, packing_encoder()))
        ).write.parquet(output)


def main() -> None:
    """Run the pipeline over a folder of corpus tables, and write the training sequences with their token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder")
    args = parser.parse_args()
    write_sequences(build_session(), args.data_dir, args.output)


if __name__ == "__main__":
    main()
