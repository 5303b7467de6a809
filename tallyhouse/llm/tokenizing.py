"""Encode documents as token IDs using a ``tokenizers`` JSON file."""

import itertools
import os
import string

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from tallyhouse.llm.plain_words import PlainWordPattern, keeps_letters_together
from tallyhouse.llm.word_memo import WordBoundaries, WordCache

# Delimiter for encoding many words in one call. It cannot occur within a word, since texts are split before its space.
_SEPARATOR = "\x00 !"
_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's 12 345 of the  spaced,\n\n indented \tNew York words . "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"] if folder is None else folder, name)


class DocumentEncoder:
    """Encodes each text with the tokenizer at ``path``, appending ``end_id`` but adding no other special tokens.

    With ``special_as_text``, special token strings in the input are encoded as plain text, so a document cannot inject
    an end-of-document token. The file is read at construction time, so executors do not need access to it. Raises
    ``ValueError`` if the tokenizer merges tokens across the spaces between words.
    """

    def __init__(self, path: str, end_id: int, special_as_text: bool = False):
        self.end_id = end_id
        self._special_as_text = special_as_text
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(end_id, self._tokenizer.get_vocab_size() - 1)
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if keeps_letters_together(self._tokenizer):
            self._plain = PlainWordPattern(self._tokenizer)
            delimiters = "".join(
                char
                for char in string.punctuation + "\t\n\r"
                if char not in added_tokens
            )
            self._memo = WordCache(
                self._encode_by_kind,
                edges=WordBoundaries(self._plain.letters, delimiters, at_lines=True),
            )
        elif _splits_off_punctuation(self._tokenizer) and set(".,").isdisjoint(
            added_tokens
        ):
            self._memo = WordCache(
                self._encode_words, edges=WordBoundaries(string.ascii_letters, ".,")
            )
        else:
            self._memo = WordCache(self._encode_words)
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        if self.encode(pa.array([_PROBE_TEXT + added_tokens]))[0][
            :-1
        ].tolist() != self._ids(_PROBE_TEXT + added_tokens):
            raise ValueError(
                f"the tokenizer in {path} does not treat each word on its own"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offsets into them. ``texts`` must not contain nulls."""
        ids_per_word, word_offsets = self._memo.look_up(texts)
        offsets = ids_per_word.offsets.to_numpy()[word_offsets]
        return np.insert(
            ids_per_word.flatten().to_numpy(), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    def _ids(self, text: str) -> list[int]:
        # Set on every call because this flag is lost when the tokenizer is serialised to an executor.
        self._tokenizer.encode_special_tokens = self._special_as_text
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_by_kind(self, words: list[str]) -> pa.ListArray:
        is_plain = self._plain.among(words)
        plain_ids = self._plain.encode(
            list(itertools.compress(words, is_plain.tolist()))
        )
        other_ids = self._encode_words(
            list(itertools.compress(words, (~is_plain).tolist()))
        )
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        id_batches = (
            self._ids(_SEPARATOR.join((*batch, "")))
            for batch in itertools.batched(words, _WORDS_PER_CALL)
        )
        ids = np.fromiter(itertools.chain.from_iterable(id_batches), np.uint32)
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(words))
        return pa.ListArray.from_arrays(np.append(0, end_offsets), ids[~is_separator])


def _splits_off_punctuation(tokenizer: Tokenizer) -> bool:
    """Return whether a full stop or comma after a letter always starts a new token."""
    pre_tokens = (
        tokenizer.pre_tokenizer.pre_tokenize_str("a.b,C. d,")
        if tokenizer.pre_tokenizer
        else []
    )
    return {1, 3, 5, 8} <= {start for _, (start, _) in pre_tokens}
