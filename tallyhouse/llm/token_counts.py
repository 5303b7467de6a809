"""Count the tokens a unigram tokenizer would produce, without materialising them.

An Aho-Corasick automaton finds all vocabulary pieces in a word in a single pass. The Viterbi recurrence tracks the
token count alongside the best score, so no lattice or backtracking is needed.
"""

import json
import math
from collections.abc import Iterable
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tallyhouse.llm.columns import valid_utf8_text
from tallyhouse.llm.execution import apply_to_texts
from tallyhouse.llm.text_arrays import segment_sums
from tallyhouse.llm.word_memo import WordCache

WORD_MARK = "▁"

_UNKNOWN_PENALTY = 10.0
_FUSES = 0


class UnigramCounter:
    """Counts as the Unigram model of ``tokenizers`` does behind a Metaspace pre-tokenizer, with no normaliser.

    Each space becomes a word mark that starts a word, and so does the start of the text. Scores add up in double
    precision. Of paths with equal scores, the one with the longer last piece wins. A character that is not a piece
    scores 10 below the worst piece, and counts as its UTF-8 bytes with ``byte_fallback``; otherwise a run of them is
    one token.
    """

    def __init__(
        self, pieces: Iterable[tuple[str, float]], byte_fallback: bool = False
    ):
        scores = dict(pieces)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._memo = WordCache(self._count_each)

    @classmethod
    def from_file(cls, path: str) -> "UnigramCounter":
        """Load pieces and scores from a ``tokenizers`` Unigram ``.json`` file or a SentencePiece model."""
        if path.endswith(".json"):
            model = json.loads(Path(path).read_bytes())["model"]
            if model.get("type") != "Unigram":
                raise ValueError(f"{path} has no scored pieces")
            return cls(model["vocab"], model.get("byte_fallback", False))
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in reserved_checks)]
        return cls(
            [(model.id_to_piece(i), model.get_score(i)) for i in normal_ids],
            any(map(model.is_byte, ids)),
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text. ``texts`` must not contain nulls."""
        tokens_per_word, offsets = self._memo.look_up(texts)
        return pa.array(segment_sums(tokens_per_word.to_numpy(), offsets))

    def _count_each(self, segments: list[str]) -> pa.Array:
        counts = []
        for segment in segments:
            words = (
                segment.replace(" ", WORD_MARK).removeprefix(WORD_MARK).split(WORD_MARK)
            )
            counts.append(
                sum([self._best_path_length(WORD_MARK + word) for word in words])
            )
        return pa.array(counts, pa.int32())

    def _best_path_length(self, word: str) -> int:
        # Matches are ordered by end position, longest first, so the strict comparison gives ties to the longer piece.
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            matches = sorted(
                [*matches, *self._unknown_characters(word)], key=itemgetter(0)
            )
        # Entry i is for the best path ending at character i. The extra entry, at index -1, is the empty path.
        scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_piece_tokens = [1] * (len(word) + 1)
        for end, (length, score, n_tokens) in matches:
            prev_end = end - length
            score += scores[prev_end]
            if score > scores[end]:
                scores[end] = score
                counts[end] = counts[prev_end] + (
                    n_tokens or last_piece_tokens[prev_end] != _FUSES
                )
                last_piece_tokens[end] = n_tokens
        return counts[-2]

    def _unknown_characters(
        self, word: str
    ) -> list[tuple[int, tuple[int, float, int]]]:
        return [
            (
                position,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else _FUSES,
                ),
            )
            for position, character in enumerate(word)
            if character not in self._characters
        ]


def count_tokens(docs_df: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Add an ``n_tokens`` column with the exact token count of each full text, without a shuffle.

    Null or empty texts have 0 tokens. Only the text is read, so duplicate rows get the same count and nulls in other
    columns have no effect. An existing ``n_tokens`` column is replaced, and empty input gives an empty result.
    """
    return docs_df.withColumn(
        "n_tokens",
        apply_to_texts(docs_df.sparkSession, counter.count, valid_utf8_text(), "long"),
    )
