"""Fast encoding of whole texts with a tokenizer file.

A blank followed by a visible character always begins a new piece for these
tokenizers, and so does punctuation after letters.  A text may be cut there,
and each different word needs encoding once.  Plain letters are one piece, so
they go straight to the tokenizer's merges without its search for pieces.  The
ids of words seen are kept as bytes; a text's ids are joined from them.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

_CUT = re.compile(r" (?=\S)")
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-ɏ]+", "[!-/:-@\\[-`{-~]*"
#: Letters with the punctuation that ends them and, maybe, as much on the next line.
_PLAIN = re.compile(f"({_LETTERS})({_MARKS})(?:(\n{_LETTERS})({_MARKS}))?")
_SAMPLE = ["a", "straße", "élan", "abcÿǆ", "unlikeliest"]


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte: itself if visible, else the next one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(0x100 + k) for k, byte in enumerate(others)}


class _Words(dict):
    """The ids of each word after a blank, found when first asked for.

    An empty word, or one that begins with white space, has none of its own.
    """

    def __init__(self, find: Callable[[str], bytes]) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise KeyError(word)
        ids = self[word] = self.find(word)
        return ids


class WordEncoder:
    """Encodes texts to unsigned 32-bit ids, without special tokens."""

    #: Words remembered per process, about 200 bytes each: the latest half and those they displaced.
    MOST_WORDS = 1_000_000

    def __init__(self, path: str, most_words: int = MOST_WORDS) -> None:
        self.MOST_WORDS = most_words
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        #: Whether capitals are encoded like small letters.
        self.caseless = self._ids("AB") == self._ids("ab")
        self.seen, self.older = _Words(self._word), {}
        #: The ids of what may follow a word's first letters: punctuation, or a line end with more letters.
        self.parts: dict[str, bytes] = {"": b""}
        self.model, self.bytes = self.tokenizer.model, _byte_letters()
        self.blank = self.bytes[0x20] if self._merged(self.bytes[0x20] + "a") == self._ids(" a") else ""
        self.line = self._ids("\n")
        #: Whether the merges alone give the tokenizer's ids for plain letters.
        self.direct = all(self._letters(x) == self._ids(" " + x) and self._letters("\n" + x) == self._ids("\n" + x) for x in _SAMPLE)

    def _ids(self, text: str) -> bytes:
        return array(self.kind, self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _merged(self, piece: str) -> bytes:
        return array(self.kind, [token.id for token in self.model.tokenize(piece)]).tobytes()

    def _letters(self, stem: str) -> bytes:
        """The ids of plain letters after a blank, or after the line end that they bring along."""
        before, blank, piece = (self.line, "", stem[1:]) if stem[0] == "\n" else (b"", self.blank, stem)
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(self.bytes)
        return before + self._merged(blank + piece)

    def _word(self, word: str) -> bytes:
        """The ids of a word after a blank."""
        if (ids := self.older.get(word)) is not None:
            return ids
        plain = word.lower() if self.caseless else word
        match = _PLAIN.fullmatch(plain) if self.direct else None
        if match is None:
            return self._ids(" " + word)
        stem, *others = match.groups("")
        found = self._letters(stem) if stem == word else self.seen[stem]
        for part in others:
            if part not in self.parts:
                self.parts[part] = self._letters(part) if part[-1].isalpha() else self._ids(part)
            found += self.parts[part]
        return found

    def _text(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            ids = b"".join(map(self.seen.__getitem__, words))
        except KeyError:  # runs of blanks: cut before visible characters only
            first, *words = _CUT.split(text)
            ids = b"".join(map(self.seen.__getitem__, words))
        return self._ids(first) + ids

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null is empty."""
        found = []
        for text in texts:
            if len(self.seen) + len(self.parts) > self.MOST_WORDS // 2:
                self.seen, self.older, self.parts = _Words(self._word), dict(self.seen), {"": b""}
            found.append(np.frombuffer(self._text(text or ""), dtype=self.kind).astype("<u4"))
        return found


@lru_cache(maxsize=2)
def encoder(path: str, most_words: int = WordEncoder.MOST_WORDS) -> WordEncoder:
    """The process's encoder for a tokenizer file."""
    return WordEncoder(path, most_words)
