"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the byte n-grams of length 1 to 4 that two texts share, normalized so that
every text has similarity 1 with itself. The Nystrom method approximates each one-versus-rest regression using the
kernel against a few hundred landmark passages. Because the model is linear in the n-grams, the landmarks and their
coefficients reduce to a single weight matrix, and scoring a batch of texts takes one matrix multiplication.
"""

import itertools
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, length, lit, struct, substring, when

from tallyhouse.llm.columns import valid_utf8_text
from tallyhouse.llm.execution import apply_to_texts
from tallyhouse.llm.sampling import stratified_sample
from tallyhouse.llm.text_arrays import make_struct_array, deduplicate_sorted

log = logging.getLogger(__name__)

UNDETERMINED = "und"

_LANDMARK_CHARS = 2_000
_BATCH_TEXTS = 32
_FOLD_ROWS = 16_384
# Digits, punctuation and whitespace carry little language signal, so map every non-letter ASCII byte to a space.
_BLANK_NON_LETTERS = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_PREFIX_MASKS = np.array([0xFFFFFF00, 0xFFFF0000, 0xFF000000], np.uint32)
_SOFTMAX_SCALE_GRID = np.geomspace(1, 64, 37)


def extract_byte_ngrams(texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct byte n-grams of each lowercased text, packed into 32-bit integers."""
    ngrams_per_text = []
    for text in pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist():
        padded = b" " + text.translate(_BLANK_NON_LETTERS) + b"   "
        four_grams = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        four_grams.sort()
        # Padding ensures that every shorter n-gram is a prefix of a 4-gram.
        ngrams = [deduplicate_sorted(four_grams)]
        for mask in _PREFIX_MASKS:
            ngrams.append(deduplicate_sorted(ngrams[-1] & mask))
        ngrams_per_text.append(np.concatenate(ngrams))
    return ngrams_per_text


def _presence_matmul(
    texts: pa.Array, vocab: np.ndarray, get_rows: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by a matrix with one row per n-gram in the sorted ``vocab``.

    Each batch uses only the rows for the n-grams it contains, which ``get_rows`` fetches by index.
    """
    products = [get_rows(np.empty(0, np.int64))]
    for batch in itertools.batched(extract_byte_ngrams(texts), _BATCH_TEXTS):
        sizes = np.fromiter(map(len, batch), np.int64)
        batch_ngrams = np.concatenate(batch)
        indices = vocab.searchsorted(batch_ngrams).clip(max=len(vocab) - 1)
        in_vocab = vocab[indices] == batch_ngrams
        in_batch = np.zeros(len(vocab), bool)
        in_batch[indices[in_vocab]] = True
        presence = np.zeros((len(batch), np.count_nonzero(in_batch)), np.float32)
        presence[
            np.repeat(np.arange(len(batch)), sizes)[in_vocab],
            (in_batch.cumsum() - 1)[indices[in_vocab]],
        ] = 1
        products.append(
            presence @ get_rows(np.flatnonzero(in_batch)) / np.sqrt(sizes)[:, None]
        )
    return np.concatenate(products)


class Landmarks:
    """N-gram vocabulary of the landmark passages, with a bitmap of the passages that contain each n-gram."""

    def __init__(self, passages: Sequence[str]):
        passage_ngrams = extract_byte_ngrams(pa.array(passages, pa.string()))
        self.grams = deduplicate_sorted(np.sort(np.concatenate(passage_ngrams)))
        self._norms = np.sqrt([len(ngrams) for ngrams in passage_ngrams])
        self._bits = np.zeros(
            (len(self.grams), (len(passage_ngrams) + 7) // 8), np.uint8
        )
        for index, ngrams in enumerate(passage_ngrams):
            self._bits[self.grams.searchsorted(ngrams), index // 8] |= 0x80 >> index % 8

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return _presence_matmul(texts, self.grams, self._holders) / self._norms

    def kernel_rows(self, texts: pa.Array) -> pa.Array:
        """Return :meth:`kernel` as an Arrow array with one list per text."""
        return pa.array(list(self.kernel(texts)), pa.list_(pa.float64()))

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark ``coefficients`` to equivalent per-n-gram weights."""
        scaled = coefficients / self._norms[:, None]
        blocks = np.array_split(
            np.arange(len(self.grams)), len(self.grams) // _FOLD_ROWS + 1
        )
        return np.concatenate([self._holders(block) @ scaled for block in blocks])

    def _holders(self, ngram_indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            self._bits[ngram_indices], axis=1, count=len(self._norms)
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over byte n-grams.

    ``weights`` has one row per n-gram and one column per language. ``sharpness`` is the softmax inverse temperature.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray
    sharpness: float

    def prediction(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of ``lang_pred`` and ``score`` for a non-null text column."""
        unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        predicted = apply_to_texts(
            spark, self._predict, text, "lang_pred string, score double"
        )
        return when(_has_letter(text), predicted).otherwise(unknown)

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        probs = _softmax(
            self.sharpness
            * _presence_matmul(texts, self.grams, self.weights.__getitem__)
        )
        return make_struct_array(
            lang_pred=pa.array(self.languages).take(probs.argmax(axis=1)),
            score=probs.max(axis=1),
        )


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = 4_000,
    landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, skipping rows with no language or no letters.

    Training uses at most ``max_examples`` distinct, untruncated texts, split evenly across languages. Landmark passages
    are taken from about ``landmarks`` of them, at least one per language. These two limits bound the model size and the
    data collected to the driver. If no row is usable, the returned model has no languages.
    """
    texts = labelled.select(
        col("lang").cast("string").alias("label"), valid_utf8_text()
    )
    examples, label_totals = stratified_sample(
        texts.filter(_has_letter(col("text"))), "text", max_examples
    )
    passage_start = greatest(
        lit(1), ((length("text") - _LANDMARK_CHARS) / 2).cast("int")
    )
    landmark_examples = examples.filter(
        col("rank") <= max(1, landmarks // max(1, len(label_totals)))
    )
    passages = sorted(
        row[0]
        for row in landmark_examples.select(
            substring("text", passage_start, _LANDMARK_CHARS)
        ).collect()
    )
    if not passages:
        log.warning(
            "no text has both a language and a letter, so no language was learned"
        )
        return LanguageModel((), np.empty(0, np.uint32), np.empty((0, 0)), 1.0)

    basis = Landmarks(passages)
    kernel_row = apply_to_texts(
        labelled.sparkSession, basis.kernel_rows, col("text"), "array<double>"
    )
    rows = examples.select("label", "rank", kernel_row.alias("kernel")).toArrow()
    rows = rows.sort_by([("label", "ascending"), ("rank", "ascending")])
    languages, label_indices = np.unique(rows["label"].to_numpy(), return_inverse=True)
    kernel = pc.list_flatten(rows["kernel"]).to_numpy().reshape(len(rows), -1)
    targets = np.where(label_indices[:, None] == np.arange(len(languages)), 1.0, 0.0)
    coefficients, loo_scores = _nystrom_ridge(
        kernel, basis.kernel(pa.array(passages)), targets, ridge
    )
    return LanguageModel(
        tuple(languages),
        basis.grams,
        basis.fold(coefficients),
        _fit_softmax_scale(loo_scores, targets),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full text as ``lang_pred`` and its probability as ``score``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties
    go to the alphabetically first language. Only the text is read, so duplicate rows get the same prediction and nulls
    in other columns have no effect. Existing ``lang_pred`` and ``score`` columns are overwritten, and empty input
    returns an empty result.
    """
    prediction = model.prediction(docs.sparkSession, valid_utf8_text())
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged, and ``languages`` defaults to all of the model's languages. A model with no languages
    has no basis for filtering, so it keeps every text that contains a letter.
    """
    if not model.languages:
        return docs.filter(_has_letter(valid_utf8_text()))
    prediction = model.prediction(docs.sparkSession, valid_utf8_text())
    allowed_languages = model.languages if languages is None else languages
    return docs.filter(
        prediction["lang_pred"].isin(*allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _nystrom_ridge(
    kernel: np.ndarray, landmark_kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the ridge regression and return the per-landmark coefficients and each example's leave-one-out scores."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_tolerance = eigenvalues > 1e-6 * eigenvalues.max()
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = kernel @ whitening
    regularized_pinv = np.linalg.solve(
        features.T @ features + ridge * np.eye(features.shape[1]), features.T
    )
    weights = regularized_pinv @ targets
    leverage = np.einsum("ij,ji->i", features, regularized_pinv)[:, None]
    return whitening @ weights, (features @ weights - leverage * targets) / (
        1 - leverage
    )


def _fit_softmax_scale(scores: np.ndarray, targets: np.ndarray) -> float:
    """Find the softmax scale that minimizes log loss. Label smoothing by one pseudo-example keeps it finite."""
    smoothed_targets = (targets * len(targets) + 1 / targets.shape[1]) / (
        len(targets) + 1
    )
    losses = [
        -(smoothed_targets * np.log(_softmax(scale * scores) + 1e-300)).sum()
        for scale in _SOFTMAX_SCALE_GRID
    ]
    return float(_SOFTMAX_SCALE_GRID[np.argmin(losses)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
