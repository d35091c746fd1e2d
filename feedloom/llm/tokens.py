"""Token ids of whole texts, from a byte-level BPE vocabulary file of the ``tokenizers`` library.

Text is cut in front of every space that a visible character follows. The
vocabulary's own pre-splitting always cuts there, so the pieces can be encoded
one by one, and a piece that comes up again (most words do) is looked up
instead of being merged anew. ``encode_text`` returns the same ids as encoding
the whole text at once.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import regex

from feedloom.llm.held import held

VOCABULARY = "byte_bpe_50k.json"
#: A space next to other white space, or at the end: a plain cut at spaces does not hold there.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
#: How byte-level vocabularies of this family split a text before they merge bytes.
SPLITS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Signs that often end a word; they are split from it.
MARKS = frozenset(".,:;?!")
#: Longer pieces are not remembered, so the number of pieces bounds the memory they take.
LONGEST = 64
#: Pieces that each table of an encoder remembers. There are several tables, and an executor may have several workers.
REMEMBERED = 800_000
_BEFORE_WORD = re.compile(r"(?= \S)")


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


def _pieces(text: str) -> tuple[str, list[str]]:
    """What a text starts with, which may be nothing, and the pieces that follow a space each, without it."""
    if not _LOOSE_SPACE.search(text):
        first, *rest = text.split(" ")
        return first, rest
    first, *rest = _BEFORE_WORD.split(text)
    if first[:1] == " ":
        first, rest = "", [first, *rest]
    return first, [p[1:] for p in rest]


class _SplitIds(dict):
    """Ids of the vocabulary's own splits (words, numbers, runs of signs or of white space), merged on their first use."""

    def __init__(self, model, remember: int):
        super().__init__()
        self._tokenize, self._letters, self._remember = model.tokenize, _byte_letters(), remember

    def merged(self, split: str) -> bytes:
        letters = "\u0120" + split[1:] if split[0] == " " and split[1:].isalnum() and split.isascii() else split.encode().decode("latin-1").translate(self._letters)
        return array("I", [t.id for t in self._tokenize(letters)]).tobytes()

    def __missing__(self, split: str) -> bytes:
        ids = self.merged(split)
        if len(split) > LONGEST:
            return ids
        if len(self) >= self._remember:
            self.clear()
        self[split] = ids
        return ids


class _PieceIds(dict):
    """Ids of pieces that follow ``before``: nothing at a text's start, else one space."""

    def __init__(self, splits: _SplitIds, before: str, remember: int):
        super().__init__()
        self._splits, self._before, self._remember = splits, before, remember

    def sign_count(self, sign: str) -> int:
        return len(self._splits[sign]) // 4

    def ids(self, piece: str) -> bytes:
        splits, text = self._splits, self._before + piece
        return splits.merged(text) if piece.isalpha() else b"".join([splits[s] for s in SPLITS.findall(text)])

    def __missing__(self, piece: str) -> bytes:
        word = piece[:-1]
        if piece[-1:] in MARKS and word.isalpha():
            return self[word] + self._splits[piece[-1]]
        ids = self.ids(piece)
        if len(piece) > LONGEST:
            return ids
        if len(self) >= self._remember:
            self.clear()
        self[piece] = ids
        return ids


class _PieceCounts(dict):
    """How many ids each piece of a ``_PieceIds`` has. Small numbers take far less memory than the ids."""

    def __init__(self, pieces: _PieceIds, remember: int):
        super().__init__()
        self._pieces, self._remember = pieces, remember

    def __missing__(self, piece: str) -> int:
        word = piece[:-1]
        if piece[-1:] in MARKS and word.isalpha():
            return self[word] + self._pieces.sign_count(piece[-1])
        count = len(self._pieces.ids(piece)) // 4
        if len(piece) > LONGEST:
            return count
        if len(self) >= self._remember:
            self.clear()
        self[piece] = count
        return count


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering up to ``remember`` pieces."""

    def __init__(self, path: str, remember: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        splits = _SplitIds(self._tokenizer.model, remember)
        self._first = _PieceIds(splits, "", remember)
        self._spaced = _PieceIds(splits, " ", remember)
        self._counts = _PieceCounts(self._first, remember), _PieceCounts(self._spaced, remember)

    def encode_whole(self, text: str) -> bytes:
        """The ids of a text, encoded in one call."""
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode_text(self, text: str | None) -> bytes:
        """The ids of one whole text; none for a null or empty text."""
        if not text:
            return b""
        if any(s in text for s in self._special):
            return self.encode_whole(text)
        first, rest = _pieces(text)
        return (self._first[first] if first else b"") + b"".join(map(self._spaced.__getitem__, rest))

    def count_text(self, text: str | None) -> int:
        """The number of ids that ``encode_text`` returns, without building them."""
        if not text:
            return 0
        if any(s in text for s in self._special):
            return len(self.encode_whole(text)) // 4
        first, rest = _pieces(text)
        at_start, spaced = self._counts
        return (at_start[first] if first else 0) + sum(map(spaced.__getitem__, rest))


def encoder(path: str, use: str = "ids", remember: int = REMEMBERED) -> TextEncoder:
    """The worker's encoder for this vocabulary, kept until a task needs another large helper.

    Encoders for different uses are apart, so that none remembers both ids and their numbers.
    """
    return held((path, use, remember), lambda: TextEncoder(path, remember))
