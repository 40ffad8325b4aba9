"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

VOCABULARY = "byte_bpe_50k.json"
# Characters whose class (letter, digit, white space, other) is the same in every Unicode version and library.
_PLAIN = re.compile(r"[\n\r\t -~À-ÖØ-öø-ÿ]*").fullmatch
# The split that byte-level vocabularies apply before merging, for plain characters.
_PIECES = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[^\sA-Za-zÀ-ÖØ-öø-ÿ0-9]+|\s+(?!\S)|\s+"
).findall


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else the next from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class _Pieces(dict):
    """Ids by piece; a piece that is looked up for the first time is encoded."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self._encode(piece)
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without adding special tokens.

    The strings of special tokens inside a text get their ids, as is the library's default.

    A byte-level vocabulary first cuts a text into words, numbers, signs and white
    space, and never merges across the cuts. Plain texts are cut here, each piece is
    encoded once, and its ids are remembered for the next time. After a text that
    brings them over ``remembered`` pieces, all are forgotten. Texts with other
    characters, and other kinds of vocabulary, are encoded whole.
    """

    def __init__(self, folder: str | None = None, file: str = VOCABULARY, remembered: int = 400_000):
        self._tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
        marks = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._has_marks = re.compile("|".join(marks)).search if marks else lambda text: None
        split = self._tokenizer.pre_tokenizer
        self._by_piece = isinstance(split, ByteLevel) and not split.add_prefix_space and self._tokenizer.normalizer is None
        self._model, self._letters = self._tokenizer.model, _byte_letters()
        self._known = _Pieces(self._encode_piece)
        self._remembered = remembered

    def encode_whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(self._letters)
        return array("I", [token.id for token in self._model.tokenize(letters)]).tobytes()

    def __call__(self, text: str) -> bytes:
        if not self._by_piece or not _PLAIN(text) or self._has_marks(text):
            return self.encode_whole(text)
        if len(self._known) > self._remembered:
            self._known.clear()
        return b"".join(map(self._known.__getitem__, _PIECES(text)))
