"""Load public tokenizer files and split texts into pre-tokens that can be encoded independently."""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from rowtide.llm.arrays import lengths_to_offsets

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
# Suffixes that byte-level tokenizers split off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Unicode has no letters, numbers or whitespace beyond its first four planes.
_CLASSIFIED_CODE_POINTS = 0x40000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer loaded from a Hugging Face ``.json`` file or a SentencePiece ``.model`` file.

    The file is read on the driver, so executors do not need it. Texts are split only for plain byte-level
    tokenizers; otherwise each text is a single pre-token, which is slower but still exact.
    """

    def __init__(self, path: str) -> None:
        self._content = Path(path).read_bytes()
        self._is_json = path.endswith(".json")
        config = json.loads(self._content) if self._is_json else {}
        self._classes = _character_classes() if _is_plain_byte_level(config) else None
        special_tokens = sorted(
            (token["content"].encode() for token in config.get("added_tokens", [])),
            reverse=True,
        )
        self._special = (
            re.compile(b"|".join(map(re.escape, special_tokens)))
            if special_tokens
            else None
        )

    def pre_tokens(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split valid UTF-8 texts, returning a flat array of pre-tokens and the offsets of the texts within it."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._classes is not None:
            special_spans = list(self._special_spans(data, text_offsets))
            is_boundary[list(chain.from_iterable(special_spans))] = True
            char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
            code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
            is_boundary[char_offsets] = _find_pretoken_starts(
                code_points, self._classes.take(code_points), is_boundary[char_offsets]
            )
            for start, end in special_spans:
                is_boundary[start + 1 : end] = False
        offsets = np.flatnonzero(is_boundary)
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )
        return pre_tokens, np.searchsorted(offsets, text_offsets)

    def encode(self, pre_tokens: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per pre-token, without adding special tokens."""
        strings = [pre_token.decode() for pre_token in pre_tokens]
        if self._is_json:
            encoding = self._library.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            return np.array(encoding.ids, "<u4"), np.bincount(
                np.array(encoding.word_ids, int), None, len(strings)
            )
        encoded = self._library.encode(strings, num_threads=1)
        return np.fromiter(chain.from_iterable(encoded), "<u4"), np.fromiter(
            map(len, encoded), int
        )

    def _special_spans(
        self, data: bytes, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the byte spans of special tokens. The library extracts them first, preferring the longest match."""
        if self._special and self._special.search(data):
            for start, end in pairwise(text_offsets):
                yield from (
                    match.span() for match in self._special.finditer(data, start, end)
                )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
        if not self._is_json:
            return sentencepiece.SentencePieceProcessor(model_proto=self._content)
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_plain_byte_level(config: dict[str, Any]) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    special_tokens = config.get("added_tokens", [])
    unsupported = [config.get("normalizer"), pre_tokenizer.get("add_prefix_space")]
    unsupported += [
        token.get(option)
        for token in special_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any(unsupported)
    )


def _find_pretoken_starts(
    code_points: np.ndarray, classes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters where the byte-level regex starts a pre-token, for a batch of texts."""
    is_boundary = np.append(is_text_start, True)
    is_boundary[1:-1] |= classes[1:] != classes[:-1]
    # The last whitespace character before a word is its own pre-token, except a space, which prefixes the word.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == _BLANK) & is_boundary[1:-1] & ~is_text_start[1:]
    )
    is_boundary[last_whitespace] = True
    is_boundary[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False
    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return is_boundary[:-1]


def _character_classes() -> np.ndarray:
    """Classify every code point using the tokenizer library itself, to avoid a Unicode version mismatch."""
    pre_tokenize = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    ).pre_tokenize_str
    code_points = np.r_[
        : ord(" "), ord(" ") + 1 : 0xD800, 0xE000:_CLASSIFIED_CODE_POINTS
    ]
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    classes[ord(" ")] = _BLANK
    for chunk in np.array_split(code_points, 64):
        for _, (start, end) in pre_tokenize("".join(map(chr, chunk.tolist()))):
            for char_class, example_char in (
                (_LETTER, "a"),
                (_NUMBER, "1"),
                (_BLANK, "\t"),
            ):
                if len(pre_tokenize(example_char + chr(chunk[start]))) == 1:
                    classes[chunk[start:end]] = char_class
    return classes
