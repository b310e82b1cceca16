"""Token ids of texts.

Ordinary texts go through the fastest library that reads the vocabulary. Very long
runs without a space, or of white space, would take it too long or end it, and it
may judge lately assigned letters by another Unicode table. Texts with these go
through the vocabulary's own library word by word, as tokens never span words.
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import regex
import sentencepiece
import tiktoken
import tokenizers

#: Words that a process remembers before it starts afresh.
REMEMBERED = 400_000
#: Runs that only the word-by-word way handles well.
LONG_RUN = regex.compile(r"\s{5000}|\S{5000}")
#: Characters of a text encoded at once, and words held at once.
LONG, WORDS_AT_ONCE = 1 << 20, 200_000


@lru_cache(maxsize=200_000)
def _lately_assigned(char: str) -> bool:
    """Whether Unicode tables of different age may disagree on a letter."""
    return unicodedata.category(char)[0] in "LN" and unicodedata.ucd_3_2_0.category(char) == "Cn"


def _slices(pattern: regex.Pattern, text: str) -> Iterator[list[str]]:
    """The words of a text, in lists of bounded length."""
    if len(text) <= LONG:
        yield pattern.findall(text)
        return
    found = (match.group() for match in pattern.finditer(text))
    while words := list(islice(found, WORDS_AT_ONCE)):
        yield words


class _Unsure(Exception):
    """The words of a text depend on the age of Unicode tables."""


class _Known(dict):
    """Ids of words, asked from a byte-level model when a word is first seen."""

    def __init__(self, model: tokenizers.models.BPE, written: dict[int, int]):
        super().__init__()
        self.tokenize, self.written, self.space = model.tokenize, written, chr(written[32])

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            text = word.replace(" ", self.space)
        elif any(map(_lately_assigned, word)):
            raise _Unsure
        else:
            text = word.encode().decode("latin-1").translate(self.written)
        ids = self[word] = array("I", [token.id for token in self.tokenize(text)]).tobytes()
        return ids


class ByteLevel:
    """A byte-level vocabulary of the ``tokenizers`` library.

    ``lengths`` holds the bytes of every token. Special tokens in a text are
    ordinary text.
    """

    words = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
             r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
    pattern = regex.compile(words)

    def __init__(self, path: str):
        self.library = tokenizers.Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        # The vocabulary writes a byte as one character: printable Latin-1 as it
        # is, and the other bytes in order as the characters from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        self.written = {b: 0x100 + k for k, b in enumerate(sorted(set(range(256)) - set(shown)))}
        size = self.library.get_vocab_size()
        self.tokens = [self.library.id_to_token(i) for i in range(size)]
        self.lengths = np.array(list(map(len, self.tokens)), dtype=np.int64)
        self.known = _Known(self.library.model, self.written)
        byte = {chr(c): b for b, c in self.written.items()}
        special = self.library.get_added_tokens_decoder()
        ranks = {bytes([byte.get(c, ord(c)) for c in token]): i for i, token in enumerate(self.tokens) if i not in special}
        self.quick = tiktoken.Encoding("byte-level", pat_str=self.words, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray | None:
        """Ids of a text, or None if its tokens don't spell it."""
        odd = len(text) >= 5000 and LONG_RUN.search(text) or not text.isascii() and any(map(_lately_assigned, set(text)))
        if not odd:
            return self.quick.encode_to_numpy(text, disallowed_special=())
        parts = []
        try:
            for words in _slices(self.pattern, text):
                if len(self.known) > REMEMBERED:
                    self.known.clear()
                parts.append(b"".join(map(self.known.__getitem__, words)))
        except _Unsure:
            parts = [array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()]
        ids = np.frombuffer(b"".join(parts), dtype=np.uint32)
        # Every token is a part of its word, so only a missing byte could differ.
        return ids if self.lengths[ids].sum() == len(text.encode()) else None


class Pieces:
    """A ``sentencepiece`` vocabulary with byte fallback, whose tokens spell a
    space and the text. ``lengths`` holds the bytes of every token."""

    pattern = regex.compile(r" +[^ \n]*|[^ \n]+|\n")

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self.library.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.library.id_to_piece, range(self.library.get_piece_size())))]
        self.lengths = np.array(list(map(len, self.tokens)), dtype=np.int64)
        # The library puts a space before a text; a line feed in between keeps it apart.
        self.before = len(self.library.encode("\n"))

    def ids(self, text: str) -> np.ndarray | None:
        """Ids of a text that begins with a space, or None if they don't spell it."""
        if len(text) <= LONG:
            parts = [(text, self.library.encode(text[1:], num_threads=1))]
        else:
            joined = ("".join(words) for words in _slices(self.pattern, text))
            parts = ((part, self.library.encode("\n" + part, num_threads=1)[self.before:]) for part in joined)
        found = []
        for part, ids in parts:
            if b"".join(map(self.tokens.__getitem__, ids)) != part.encode():
                return None
            found.append(array("I", ids).tobytes())
        return np.frombuffer(b"".join(found), dtype=np.uint32)


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> ByteLevel | Pieces:
    """The vocabulary of a file, loaded once in every process."""
    return ByteLevel(path) if path.endswith(".json") else Pieces(path)
