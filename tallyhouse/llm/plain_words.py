"""Fast path that passes letter-only words directly to a tokenizer's model.

``Tokenizer.encode`` spends most of its time searching, splitting and tracking offsets rather than in the model. For the
normalizers and pre-tokenizers listed here, a run of letters always yields a single pre-token, which can be computed
with a per-character mapping.
"""

import json
import re
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Latin, Greek and Cyrillic letters. Each is one or two UTF-8 bytes, and none combines with the preceding character.
_LETTERS = list(filter(str.isalpha, map(chr, range(0x530))))
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_PRE_TOKENIZERS = [
    [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
    [{**_BYTE_LEVEL, "use_regex": True}],
]


def keeps_letters_together(tokenizer: Tokenizer) -> bool:
    """Check that a run of letters is always one pre-token, regardless of trailing punctuation or the previous line."""
    config = json.loads(tokenizer.to_str())
    return (
        all(
            step in _NORMALIZERS
            for step in _flatten_stage(config["normalizer"], "normalizers")
        )
        and _flatten_stage(config["pre_tokenizer"], "pretokenizers") in _PRE_TOKENIZERS
        and all(map(_is_standalone_token, config["added_tokens"]))
    )


class PlainWordPattern:
    """Matcher and encoder for plain words: runs of ``letters`` with an optional leading space.

    The tokenizer must satisfy :func:`keeps_letters_together`.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        pre_tokens_by_letter = {
            letter: self._parts(f"a{letter}a") for letter in _LETTERS
        }
        char_map = {
            letter: parts[0][1:-1]
            for letter, parts in pre_tokens_by_letter.items()
            if len(parts) == 1
        }
        self.letters = "".join(char_map)
        self._pattern = re.compile(f" ?[{self.letters}]+")
        self._spellings = str.maketrans(
            {**char_map, " ": self._parts(" a")[0][:-1], "\n": "\n"}
        )

    def among(self, words: list[str]) -> np.ndarray:
        """Return a boolean mask of the ``words`` that match the plain word pattern."""
        return np.fromiter(
            map(bool, map(self._pattern.fullmatch, words)), bool, len(words)
        )

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word. All ``words`` must match the plain word pattern."""
        pre_tokens = "\n".join([*words, ""]).translate(self._spellings).split("\n")[:-1]
        ids, offsets = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, pre_tokens):
            for token in tokens:
                ids.append(token.id)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.uint32)
        )

    def _parts(self, text: str) -> list[str]:
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def _flatten_stage(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _is_standalone_token(token: dict) -> bool:
    """Check that an added token starts with punctuation, has no newline and is matched verbatim in any context."""
    has_match_options = any(
        token[option] for option in ("single_word", "lstrip", "rstrip", "normalized")
    )
    return (
        token["content"][0] in string.punctuation
        and "\n" not in token["content"]
        and not has_match_options
    )
