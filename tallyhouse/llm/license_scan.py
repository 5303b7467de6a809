"""Detect license notices anywhere in a text using only built-in Spark functions.

A notice is a tiny part of its document, so whole-document similarity cannot find it. Texts and templates are therefore
split into short overlapping windows of word-bigram shingles. MinHash LSH retrieves similar template windows for each
text window, and each candidate is verified by the exact fraction of the template's shingles found in its context. The
cost per word is independent of the number of templates, and only the context around candidates is shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    max_by,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.columns import (
    left_join_to_docs,
    explode_range,
    row_key,
    valid_utf8_text,
)
from tallyhouse.llm.license_templates import CATEGORIES, DEFAULT_TEMPLATES, Template
from tallyhouse.scratch import materialize

# LSH index rows to broadcast per scan, at about 100 bytes each. A larger index requires additional scans.
INDEX_ROWS_PER_SCAN = 2_000_000

_SAME_PLACE_WORDS = 3


@dataclass(frozen=True)
class Banding:
    """LSH settings: windows of ``window`` shingles every ``stride`` words, and bands of ``rows`` MinHash values.

    A notice is retrieved with probability at least ``1 - miss_probability`` if it contains ``intact_run`` consecutive
    shingles of its template, or all of a shorter template. The number of bands is derived from this guarantee.
    """

    window: int = 4
    stride: int = 2
    rows: int = 2
    miss_probability: float = 0.001

    def __post_init__(self):
        if not (
            1 <= self.stride <= self.window
            and self.rows >= 1
            and 0 < self.miss_probability < 1
        ):
            raise ValueError(
                f"windows must leave no gaps, and bands and probability must be positive: {self}"
            )

    @property
    def intact_run(self) -> int:
        """Length of the longest run of shingles that fits in a single window regardless of alignment."""
        return self.window - self.stride + 1

    def similarity(self, template_shingles: int) -> float:
        """Return the Jaccard similarity that an intact run guarantees between a text window and a template window."""
        overlap = min(self.intact_run, template_shingles)
        return overlap / (self.window + min(self.window, template_shingles) - overlap)

    def bands(self, template_shingles: int) -> int:
        """Return the minimum number of bands that satisfies ``miss_probability`` for a template of this length."""
        band_miss_prob = 1 - self.similarity(template_shingles) ** self.rows
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )


def find_notices(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_containment: float = 0.85,
    banding: Banding = Banding(),
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``category``, ``containment`` and ``word_offset`` per document and license found.

    ``containment`` is the fraction of a template's word bigrams found in a span of text slightly longer than the
    template, ignoring case and punctuation. ``word_offset`` is the number of words before the best match. When licenses
    of one family match at the same position, the highest containment wins, then the longest template; any remaining
    ties are all reported.
    """
    catalogue = _build_template_catalogue(docs.sparkSession, templates)
    num_bands, num_scans = _plan_bands_and_scans(catalogue, banding)
    texts = docs.select(row_key(), _words(valid_utf8_text()).alias("words"))
    index = _build_lsh_index(catalogue, banding, num_bands)
    if num_scans == 1:
        scored = _with_containment(
            _retrieve_candidates(texts, index, banding, num_bands), broadcast(catalogue)
        )
    else:
        shard_id = pmod(xxhash64("template", "template_start"), lit(num_scans))
        candidate_dfs = [
            materialize(
                _retrieve_candidates(
                    texts, index.filter(shard_id == scan), banding, num_bands
                )
            )
            for scan in range(num_scans)
        ]
        scored = _with_containment(
            reduce(DataFrame.union, candidate_dfs), catalogue.hint("merge")
        )
    verified = scored.filter(col("containment") >= min_containment)
    family_window = Window.partitionBy("row_key", "family").orderBy("word_offset")
    match_score = struct("containment", "extent")
    is_closest = match_score == F.max(match_score).over(
        family_window.rangeBetween(-_SAME_PLACE_WORDS, _SAME_PLACE_WORDS)
    )
    best_matches = verified.withColumn("is_closest", is_closest).filter("is_closest")
    return best_matches.groupBy(
        col("row_key.doc_id").alias("doc_id"), "license", "category"
    ).agg(
        F.max("containment").alias("containment"),
        min_by("word_offset", struct(-col("containment"), "word_offset")).alias(
            "word_offset"
        ),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_containment: float = 0.85,
    banding: Banding = Banding(),
) -> DataFrame:
    """Return ``doc_id``, ``n_licenses``, all ``licenses`` found and the strictest license's details for every row.

    The details are ``license``, ``category``, ``containment`` and ``word_offset`` as in :func:`find_notices`. Ties in
    strictness go to the highest containment, then to the name that sorts last. Texts without a notice, including null
    and empty ones, get ``n_licenses`` 0 and nulls. Long texts are not truncated. Rows with the same id, including a
    null id, are treated as parts of one document and each get the combined results. Other columns are ignored, and
    empty input returns an empty result.
    """
    details = struct("license", "category", "containment", "word_offset")
    strictness = struct(
        array_position(lit(list(CATEGORIES)), col("category")), "containment", "license"
    )
    notices_by_doc = find_notices(docs, templates, min_containment, banding).groupBy(
        "doc_id"
    )
    summaries = notices_by_doc.agg(
        F.count("*").alias("n_licenses"),
        array_join(sort_array(collect_set("license")), ",").alias("licenses"),
        max_by(details, strictness).alias("strictest"),
    )
    joined = left_join_to_docs(docs, summaries)
    return joined.selectExpr(
        "doc_id", "coalesce(n_licenses, 0) AS n_licenses", "licenses", "strictest.*"
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: str) -> Column:
    """Return the word bigrams as an array of strings."""
    count = greatest(F.size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda a, b: concat_ws(" ", a, b),
    )


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    if not templates or not {template.category for template in templates} <= set(
        CATEGORIES
    ):
        raise ValueError(
            f"give at least one template, each with a category among {', '.join(CATEGORIES)}"
        )
    columns = [
        lit(list(values)).alias(name)
        for name, values in zip(Template._fields, zip(*templates), strict=True)
    ]
    rows = spark.range(1).select(
        posexplode(arrays_zip(*columns)).alias("template", "row")
    )
    return (
        rows.select("template", "row.*")
        .withColumn("words", _words(col("text")))
        .drop("text")
    )


def _plan_bands_and_scans(catalogue: DataFrame, banding: Banding) -> tuple[int, int]:
    """Return the maximum number of bands any template needs and the number of shards needed to broadcast the index."""
    sizes = catalogue.select(
        F.size(_shingles("words")).alias("shingles"), F.size("words").alias("words")
    ).collect()
    if not all(size.shingles for size in sizes):
        raise ValueError("every template needs at least two words")
    num_bands = max(
        (banding.bands(size.shingles) for size in sizes if size.shingles > 1), default=1
    )
    return num_bands, math.ceil(
        num_bands * sum(size.words for size in sizes) / INDEX_ROWS_PER_SCAN
    )


def _banded_windows(
    texts: DataFrame, starts: Column, banding: Banding, num_bands: int
) -> DataFrame:
    """Return one row per window and band: ``start``, shingle hashes ``s0``, ``s1``, ..., ``band`` and ``bucket``.

    Each shingle before the start of the next window also gets its own bucket, in a negative band. This matches every
    two-word template, for which MinHash would need four times as many bands.
    """
    words = col("words")
    # A window that runs past the end repeats the last shingle, which leaves its shingle set unchanged.
    positions = [
        least(col("start") + shift, F.size(words) - 2)
        for shift in range(banding.window)
    ]
    hashes = {
        f"s{shift}": xxhash64(words[pos], words[pos + 1])
        for shift, pos in enumerate(positions)
    }
    windows = texts.withColumn("start", starts).withColumns(hashes)
    hash_seeds = [col("band") * banding.rows + row for row in range(banding.rows)]
    minhashes = [
        least(lit(2**63 - 1), *[xxhash64(name, seed) for name in hashes])
        for seed in hash_seeds
    ]
    banded = windows.withColumn(
        "band", explode(lit(list(range(-banding.stride, num_bands))))
    )
    shingle_buckets = [
        when(col("band") == -1 - shift, col(f"s{shift}"))
        for shift in range(banding.stride)
    ]
    return banded.withColumn("bucket", coalesce(*shingle_buckets, xxhash64(*minhashes)))


def _build_lsh_index(
    catalogue: DataFrame, banding: Banding, num_bands: int
) -> DataFrame:
    """Index template windows at stride 1, with one ``bucket`` per band and the shingle hashes ``t0``, ``t1``, ..."""
    window_starts = explode_range(greatest(F.size("words") - banding.window, lit(1)))
    is_indexed_band = when(F.size("words") == 2, col("band") == -1).otherwise(
        col("band") >= 0
    )
    buckets = _banded_windows(catalogue, window_starts, banding, num_bands).filter(
        is_indexed_band
    )
    return buckets.select(
        "bucket",
        "template",
        col("start").alias("template_start"),
        F.size("words").alias("template_words"),
        *[col(f"s{shift}").alias(f"t{shift}") for shift in range(banding.window)],
    )


def _retrieve_candidates(
    texts: DataFrame, index: DataFrame, banding: Banding, num_bands: int
) -> DataFrame:
    """Return each LSH candidate's ``template``, context words (``surroundings``) and context offset (``origin``)."""
    text_hashes = [col(f"s{shift}") for shift in range(banding.window)]
    template_hashes = [col(f"t{shift}") for shift in range(banding.window)]
    windows = _banded_windows(
        texts, explode_range(F.size("words") - 1, banding.stride), banding, num_bands
    )
    # A single common bigram such as "of the" can collide by chance, so require the overlap the bands are sized for.
    overlap = sum(shingle.isin(template_hashes).cast("int") for shingle in text_hashes)
    has_min_overlap = overlap >= least(
        lit(banding.intact_run), col("template_words") - 1
    )
    # Identical windows collide in every band, so skip their redundant collisions.
    is_non_redundant = (col("band") <= 0) | (
        xxhash64(*text_hashes) != xxhash64(*template_hashes)
    )
    padding = (col("template_words") / 4).cast("int") + 1
    context_start = greatest(col("start") - col("template_start") - padding, lit(0))
    context = F.slice("words", context_start + 1, col("template_words") + 2 * padding)
    candidates = windows.join(broadcast(index), "bucket").filter(
        has_min_overlap & is_non_redundant
    )
    return candidates.select(
        "row_key",
        "template",
        context_start.alias("origin"),
        context.alias("surroundings"),
    )


def _with_containment(places: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the template's metadata, its ``containment`` in the context and the match offset to each candidate."""
    template_shingles = catalogue.withColumn(
        "wanted", array_distinct(_shingles("words"))
    ).drop("words")
    joined = (
        places.distinct()
        .join(template_shingles, "template")
        .withColumn("present", _shingles("surroundings"))
    )
    return joined.withColumn(
        "shared", array_intersect("wanted", "present")
    ).withColumns(
        {
            "containment": F.size("shared") / F.size("wanted"),
            "extent": F.size("wanted"),
            "word_offset": col("origin")
            + array_position("present", get("shared", 0))
            - 1,
        }
    )
