"""Token ids of whole texts from a byte-level BPE tokenizer file.

The tokenizer cuts a text into words by a fixed pattern and encodes every word
by itself. Most words of a corpus are repeats, so each worker cuts texts at
spaces, where a word always begins, and encodes only the pieces it has not seen
lately; the ids are those of encoding the whole text, several times faster.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

END = (0).to_bytes(4, "little")
#: How byte-level BPE vocabularies of this family cut text into words.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: What only the library cuts safely: special tokens, and letters beyond Latin, which were
#: added to Unicode over the years and may be known to one library but not to another.
BEYOND_LATIN = "\u0250"
UNSETTLED = re.compile(rf"<\||[{BEYOND_LATIN}-\U0010ffff]")
#: The start of a space after a non-space character always begins a word.
CUT = regex.compile(r"(?<=\S)(?= )", flags=regex.V1)
#: Pieces kept in each of a cache's two halves, and the longest one kept (in characters).
KEPT, LONGEST = 500_000, 32


class Recent(dict):
    """Remembers the results of ``make`` for texts used lately.

    When it is full, its entries become the older half, which gives back those
    that are used again and is then replaced as a whole. So frequent texts stay,
    however many rare ones pass.
    """

    def __init__(self, make: Callable[[str], bytes], kept: int = KEPT):
        self.make, self.kept, self.older = make, kept, {}

    def __missing__(self, text: str) -> bytes:
        found = self.older.get(text)
        if found is None:
            found = self.make(text)
        if len(text) <= LONGEST:
            if len(self) >= self.kept:
                self.older = dict(self)
                self.clear()
            self[text] = found
        return found


def byte_symbols() -> str:
    """The character that stands for each byte: itself if it prints, else the next one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in prints else next(others)) for b in range(256))


class Encoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.symbols = byte_symbols()
        self.space = self.symbols[ord(" ")]
        self.written = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.words, self.pieces = Recent(self.word), Recent(self.piece)

    def word(self, word: str) -> bytes:
        """The ids of a word as the pattern cuts it."""
        return self.joined(word.encode().decode("latin-1").translate(self.symbols))

    def joined(self, symbols: str) -> bytes:
        return b"".join([self.written[t.id] for t in self.model.tokenize(symbols)])

    def piece(self, piece: str) -> bytes | None:
        """The ids of a space and what follows it up to the next one.

        None where white space meets the next space, since no word begins there.
        """
        if not piece or piece[-1].isspace():
            return None
        plain = piece.isascii()
        if plain or max(piece) < BEYOND_LATIN:
            if piece.isalpha():
                if plain:
                    return self.joined(self.space + piece)
                return self.word(" " + piece)
            if piece[:-1].isalpha():
                return self.pieces[piece[:-1]] + self.words[piece[-1]]
        return self.start(" " + piece)

    def start(self, text: str) -> bytes:
        """The ids of a text that is encoded by itself."""
        if UNSETTLED.search(text):
            return b"".join([self.written[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])
        return b"".join(map(self.words.__getitem__, WORD.findall(text)))

    def encode(self, text: str | None) -> bytes:
        """The ids of a document: those of its text (null: empty), then id 0."""
        if not text:
            return END
        first, *rest = text.split(" ")
        found = list(map(self.pieces.__getitem__, rest))
        if None in found or first[-1:].isspace():
            return b"".join(map(self.start, CUT.split(text))) + END
        return b"".join([self.start(first), *found, END])


@functools.cache
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)
