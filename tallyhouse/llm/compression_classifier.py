"""Compression-based document quality classifier.

Trains one Zstandard dictionary on good text and one on bad text. The difference in compressed size, normalised by
document length, is mapped to the probability of the good class by logistic calibration. Texts are compressed in short
independent blocks; otherwise a long text would mostly back-reference its own content instead of the dictionaries.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    exp,
    explode,
    greatest,
    lit,
    octet_length,
    row_number,
    sequence,
    substring,
    xxhash64,
)

from tallyhouse.llm.columns import doc_id, valid_utf8_text
from tallyhouse.llm.execution import apply_to_texts
from tallyhouse.llm.sampling import LabelledSample, stratified_sample
from tallyhouse.scratch import materialize

log = logging.getLogger(__name__)

BAD, GOOD = 0, 1
THRESHOLD = 0.7

_LEVEL = 3
_DICTIONARY_BYTES = 110 * 1024
_BLOCK_BYTES = 512
_BLOCKS_PER_EXAMPLE = 16
# Calibration needs held-out texts, so each fold's features come from dictionaries trained on the other folds.
_FOLDS = 4
# Size differences on very short texts are mostly noise, so add this many pseudo-bytes with a fitted difference.
_SHRINKAGE_BYTES = 64
_UNCALIBRATED_SLOPES = (20.0, 0.0)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries for the bad and good classes."""

    bad: bytes
    good: bytes

    def saved_bytes(self, texts: pa.Array) -> pa.Array:
        """Return the bytes saved per text by compressing with the good dictionary instead of the bad one."""
        compress_bad = _build_compressor(self.bad).compress
        compress_good = _build_compressor(self.good).compress
        savings = []
        for text in texts.cast(pa.large_binary()).to_pylist():
            blocks = (
                text[start : start + _BLOCK_BYTES]
                for start in range(0, len(text), _BLOCK_BYTES)
            )
            savings.append(
                sum(
                    len(compress_bad(block)) - len(compress_good(block))
                    for block in blocks
                )
            )
        return pa.array(savings, pa.int64())

    def evidence(self, spark: SparkSession, text: Column) -> list[Column]:
        """Return the feature columns: the normalised compressed size difference and the shrinkage weight."""
        length = octet_length(text) + lit(float(_SHRINKAGE_BYTES))
        return [
            apply_to_texts(spark, self.saved_bytes, text, "long") / length,
            _SHRINKAGE_BYTES / length,
        ]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and calibration coefficients. Without dictionaries, every text has log odds ``intercept``."""

    dictionaries: CompressionDictionaries | None
    intercept: float
    slopes: tuple[float, ...] = ()

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of the good class. ``text`` must not be null."""
        features = self.dictionaries.evidence(spark, text) if self.dictionaries else []
        log_odds = sum(
            (slope * x for slope, x in zip(self.slopes, features, strict=True)),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 6_000
) -> QualityModel:
    """Fit a model on ``docs`` using ``labels`` (``doc_id``, ``quality``), where 1 is good and 0 is bad.

    Samples at most ``max_examples`` documents, half per class, and reweights them to the true class proportions during
    calibration. Null, conflicting and orphaned labels are dropped, and repeated labels are deduplicated. If either
    class has no text, there is nothing to compare and the model predicts the smoothed prior of the good class.
    """
    examples, class_totals = _sample_labelled_texts(docs, labels, max_examples)
    blocks = _sample_dictionary_blocks(examples)
    prior = float(
        np.log((class_totals.get(GOOD, 0) + 1) / (class_totals.get(BAD, 0) + 1))
    )
    min_folds_per_class = min(
        len({block.fold for block in class_blocks}) for class_blocks in blocks
    )
    if min_folds_per_class == 0:
        log.warning(
            "the labels do not cover both good and bad text, so every document gets the same score"
        )
        return QualityModel(None, prior)
    if min_folds_per_class == 1:
        log.warning(
            "one kind of text has a single example, so the scores are not calibrated"
        )
        return QualityModel(_build_dictionaries(blocks), prior, _UNCALIBRATED_SLOPES)

    fold_dfs = []
    for fold in range(_FOLDS):
        features = _build_dictionaries(blocks, without_fold=fold).evidence(
            docs.sparkSession, col("text")
        )
        fold_dfs.append(examples.filter(col("fold") == fold).select("label", *features))
    held_out = np.array(sorted(reduce(DataFrame.union, fold_dfs).collect()))
    intercept, *slopes = _fit_platt_scaling(
        held_out[:, 1:],
        held_out[:, 0].astype(int),
        [class_totals[BAD], class_totals[GOOD]],
    ).tolist()
    return QualityModel(_build_dictionaries(blocks), intercept, tuple(slopes))


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, computed on the full text, and ``predicted`` (1 if ``score >= threshold``, else 0) to ``docs``.

    Null text is treated as empty and gets the calibrated baseline score. The score depends only on the text, so
    duplicate rows score the same and nulls in other columns have no effect. Existing ``score`` and ``predicted``
    columns are overwritten. Empty input returns an empty DataFrame.
    """
    scored = docs.withColumn("score", model.score(docs.sparkSession, valid_utf8_text()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, unchanged. A model without dictionaries keeps all rows."""
    if model.dictionaries is None:
        return docs
    return docs.filter(model.score(docs.sparkSession, valid_utf8_text()) >= threshold)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> LabelledSample:
    """Sample distinct labelled texts. Ids are sampled first so that only the sampled texts are shuffled."""
    valid_labels = labels.select(
        doc_id(), col("quality").cast("int").alias("label")
    ).filter(col("label").isin(BAD, GOOD))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    eligible_labels = label_ranges.filter("label = highest").join(
        docs.select(doc_id()).distinct(), "doc_id", "left_semi"
    )
    sampled_ids, class_totals = stratified_sample(
        eligible_labels, "doc_id", max_examples
    )
    sampled_docs = docs.select(doc_id(), valid_utf8_text()).join(
        broadcast(sampled_ids), "doc_id"
    )
    texts = (
        sampled_docs.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(xxhash64("text")))
    return LabelledSample(
        materialize(texts.withColumns({"rank": rank, "fold": rank % _FOLDS})),
        class_totals,
    )


def _sample_dictionary_blocks(examples: DataFrame) -> tuple[list[Row], list[Row]]:
    """Collect (bad, good) training blocks, taking a few evenly spaced ones per text so long texts do not dominate."""
    length = octet_length("text")
    step = greatest(lit(_BLOCK_BYTES), ceil(length / _BLOCKS_PER_EXAMPLE).cast("int"))
    starts = examples.filter(length > 0).withColumn(
        "start", explode(sequence(lit(1), length, step))
    )
    content = substring(col("text").cast("binary"), col("start"), _BLOCK_BYTES).alias(
        "content"
    )
    blocks = [], []
    for block in sorted(
        starts.select("label", "rank", "start", "fold", content).collect()
    ):
        blocks[block.label].append(block)
    return blocks


def _build_dictionaries(
    blocks: tuple[list[Row], list[Row]], without_fold: int | None = None
) -> CompressionDictionaries:
    samples_by_class = [
        [bytes(block.content) for block in class_blocks if block.fold != without_fold]
        for class_blocks in blocks
    ]
    # A larger dictionary would compress any text better, so cap both at the size the smaller class can fill.
    size = min(
        _DICTIONARY_BYTES, *(sum(map(len, samples)) for samples in samples_by_class)
    )
    return CompressionDictionaries(
        *(_build_dictionary(samples, size) for samples in samples_by_class)
    )


def _build_dictionary(blocks: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, blocks, k=200, d=8, level=_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few blocks, so fall back to a raw content dictionary.
        return b"".join(blocks)[:size]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level=_LEVEL, dict_data=zstd_dict, write_content_size=False, write_dict_id=False
    )


def _fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray, class_totals: Sequence[int]
) -> np.ndarray:
    """Fit the Platt scaling intercept and slopes with Newton's method. Label smoothing keeps them finite."""
    counts = np.bincount(labels)
    weights = (np.divide(class_totals, sum(class_totals)) / counts)[labels]
    targets = np.where(
        labels == GOOD, (counts[GOOD] + 1) / (counts[GOOD] + 2), 1 / (counts[BAD] + 2)
    )
    design = np.column_stack([np.ones(len(labels)), features])
    ridge = 1e-7

    def loss(candidate: np.ndarray) -> float:
        log_odds = design @ candidate
        return (
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + ridge * candidate @ candidate / 2
        )

    coefs = np.zeros(design.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (weights * (probs - targets)) + ridge * coefs
        hessian = design.T * (weights * probs * (1 - probs)) @ design + ridge * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step / 2**halvings for halvings in range(10)), key=loss)
    return coefs
