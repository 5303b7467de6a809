"""Queries that run each corpus operator on its full table, with DuckDB reference SQL where SQL can express the result.

Every query takes a Spark session and the directory containing the corpus tables.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, lit

from tallyhouse.llm.columns import doc_id
from tallyhouse.llm.compression_classifier import classify_quality, fit_quality_model
from tallyhouse.llm.decontamination import flag_contaminated
from tallyhouse.llm.jaccard_join import jaccard_join
from tallyhouse.llm.language_id import fit_language_model, identify_languages
from tallyhouse.llm.license_scan import scan_licenses
from tallyhouse.llm.packing import chunk_documents, pack_chunks
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.token_counts import UnigramCounter, count_tokens
from tallyhouse.llm.tokenizing import DocumentEncoder, tokenizer_file
from tallyhouse.llm.training_shards import write_training_shards
from tallyhouse.llm.url_filter import ALLOW, BLOCK, SiteRule, apply_url_rules
from tallyhouse.scratch import new_scratch_path

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TO_LOWER = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"


def packing_encoder() -> DocumentEncoder:
    """Return the encoder (tokenizer and end-of-document token id) used for sequence packing."""
    return DocumentEncoder(tokenizer_file("word_bpe_49k.json"), end_id=1)


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document's id hashes to the given fold. Rows with a null id are in no fold."""
    return (crc32(doc_id().cast("string")) % n_folds).eqNullSafe(fold)


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weighted vote of the quality rules."""
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        *leading_cols, "quality_probability", "voted_bad"
    )


BASE_STATISTICS_SQL = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words FROM documents
), windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, words[start:start + 4]) AS occurrences
    FROM texts, unnest(range(1, len(words) - 3)) AS starts(start)
), repeats AS (
    SELECT doc_id, count(DISTINCT start + shift) AS covered
    FROM windows, range(5) AS shifts(shift) WHERE occurrences > 1 GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS again
    FROM texts, unnest(string_split(text, chr(10))) AS parts(line) WHERE regexp_matches(line, '{_WORD_PATTERN}') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(again, 0) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
"""


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


SIMILARITY_CLASSES_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_TO_LOWER}), '{_WORD_PATTERN}') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 3], ' ') AS shingle
    FROM texts, unnest(range(1, greatest(len(words) - 2, 2))) AS starts(start) WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL
), links AS (
    SELECT common.doc_id, other FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked ``held_out`` and excluded from training."""
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(3, 1)
    )
    model = fit_language_model(docs_df.filter("NOT held_out"))
    return identify_languages(docs_df, model).select(
        doc_id(), "held_out", "lang_pred", "score"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for licence notices."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in packed 4,096-token sequences, with a checksum in place of its token ids."""
    chunks_df = chunk_documents(
        read_table(spark, data_dir, "documents"), packing_encoder()
    )
    return pack_chunks(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, using the scored pieces of the 32k vocabulary as a unigram model."""
    counter = UnigramCounter.from_file(tokenizer_file("piece_bpe_32k.model"))
    return count_tokens(read_table(spark, data_dir, "documents"), counter).select(
        doc_id(), "n_tokens"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by ``SITE_RULES``, falling back to the default glob rules if none match."""
    verdicts_df = apply_url_rules(read_table(spark, data_dir, "pages"), SITE_RULES)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", "pattern")


LONGEST_SITE_RULE_SQL = f"""
WITH rules(host, path) AS (VALUES {", ".join(f"('{rule.host}', '{rule.path}')" for rule in SITE_RULES)}), urls AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_TO_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT *, (
    SELECT max_by(rules.host || rules.path, length(rules.host || rules.path)) FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
) AS rule
FROM urls
"""


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards to a new shared directory and return each sequence's location."""
    encoder = DocumentEncoder(
        tokenizer_file("byte_bpe_50k.json"), end_id=50256, special_as_text=True
    )
    output_dir = new_scratch_path(spark, "shards")
    index_df = write_training_shards(
        read_table(spark, data_dir, "documents"), encoder, output_dir
    )
    return index_df.withColumn("folder", lit(output_dir))


def compression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter of the documents are marked ``held_out`` and excluded from training."""
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(4, 2)
    )
    model = fit_quality_model(
        docs_df.filter("NOT held_out"), read_table(spark, data_dir, "labels")
    )
    return classify_quality(docs_df, model).select(
        doc_id(), "held_out", "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
