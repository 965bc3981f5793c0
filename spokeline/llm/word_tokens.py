"""Token ids of whole texts, encoding every distinct word once.

The tokenizers served here never join characters across the border between a word and a space after it, so a text's
ids are the ids of its pieces, cut before such spaces. Words repeat far more than texts do, and a look-up
is many times cheaper than encoding. Pieces are found and looked up by 64-bit hashes, a megabyte of text at a time, so that a
known word costs no Python object.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from spokeline.llm.text_words import hash_runs, text_buffers

#: Distinct words held by a Python worker; beyond it the table starts anew.
MOST_WORDS = 1_000_000
#: Ids held for them; a table that is beyond it starts anew too.
MOST_IDS = 8_000_000
#: Longer words aren't held by a table of strings.
LONGEST = 64

#: New words that are encoded as one text, which costs less than a text for each.
WORDS_AT_ONCE = 64

#: A border: a space after a word.
WORD_BORDER = re.compile(r"(?<=\S) ")
_SPACES = re.compile(r" \s")


_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
#: Marks and the line end. An apostrophe may belong to the letters after it.
_MARK = np.zeros(256, bool)
_MARK[[10, *(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'")]] = True
#: First bytes of characters that aren't white space. Those of 0xC2 and 0xE2 are told apart by later bytes.
_SOLID = np.ones(256, bool)
_SOLID[[*range(33), 127, 0xC2, 0xE1, 0xE2, 0xE3]] = False


def find_pieces(data: np.ndarray, bounds: np.ndarray, marks: bool) -> np.ndarray:
    """Where pieces begin in the UTF-8 texts between ``bounds``: at each text, and at spaces before other characters.

    With ``marks`` also at a mark after a Latin letter.
    """
    ahead = np.r_[data, np.zeros(3, np.uint8)]
    begins = np.zeros(len(data) + 1, bool)
    space = np.flatnonzero(data == 32)
    one, two, three = (ahead[space + k] for k in (1, 2, 3))
    quote = (one == 0xE2) & (two == 0x80) & (three >= 0x90) & (three < 0xA8)
    begins[space[_SOLID[one] | quote | ((one == 0xC2) & (two > 0xA0))]] = True
    begins[bounds[1:] - 1] = False  # nothing follows a space that ends a text
    if marks and len(data):
        letter = _LETTER[data]
        accented = np.flatnonzero(data == 0xC3) + 1
        letter[accented[(data[accented] != 0x97) & (data[accented] != 0xB7)]] = True
        begins[1:-1] |= letter[:-1] & _MARK[data[1:]]
    begins[bounds[:-1]] = True
    return np.flatnonzero(begins[:-1])


def cut_words(text: str) -> list[str]:
    """The pieces of a text between spaces that follow a word; each such space belongs to the piece after it."""
    # Without a space before other white space, every space is such a border.
    return WORD_BORDER.split(text) if _SPACES.search(text) else text.split(" ")


class WordEncoder:
    """Texts to token ids with the tokenizer in a ``tokenizers`` JSON file."""

    def __init__(self, path: str, width: int = 4) -> None:
        """``width``: bytes of each id, little-endian."""
        self.tokenizer = Tokenizer.from_file(path)
        self.width = width
        self.mark = self._separator()
        self.borders = self._word_borders()
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}
        self.long: dict[str, list[str]] = {}
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core

    def _separator(self) -> tuple[str, int] | None:
        """A special token and its id. What stands between two of them in a text is encoded as if it stood alone."""
        for id, token in self.tokenizer.get_added_tokens_decoder().items():
            if token.special and not (token.lstrip or token.rstrip or token.single_word or token.normalized):
                return token.content, id
        return None

    def _word_borders(self) -> tuple[np.ndarray, bool] | None:
        """For each id whether it is the first or last of a word, and if it is the last; None if ids don't tell."""
        cut, suffix = self.tokenizer.pre_tokenizer, getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if any(token.content[:1].isalpha() for token in self.tokenizer.get_added_tokens_decoder().values()):
            return None
        by_space = isinstance(cut, pre_tokenizers.ByteLevel) and cut.use_regex and not cut.add_prefix_space
        if not suffix and (not by_space or self.tokenizer.normalizer):
            return None
        vocabulary = self.tokenizer.get_vocab()
        border = np.zeros(max(vocabulary.values()) + 1, bool)
        # \u0120 stands for a space.
        border[[id for token, id in vocabulary.items() if (token.endswith(suffix) if suffix else token.startswith("\u0120"))]] = True
        return border, bool(suffix)

    def _values(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """What the tables hold for the words whose ids lie from ``starts`` to ``ends``."""
        data = ids.astype(f"<u{self.width}").tobytes()
        return [data[a:b] for a, b in zip((starts * self.width).tolist(), (ends * self.width).tolist())]

    def _encoded_words(self, words: list[str]) -> list | None:
        """The value of each word after a space, or None if the ids don't show which of them belong to which word."""
        border, last = self.borders
        texts = [" " + " ".join(words[k : k + WORDS_AT_ONCE]) for k in range(0, len(words), WORDS_AT_ONCE)]
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable([e.ids for e in encodings]), np.uint32)
        at = np.flatnonzero(border[ids])
        if len(at) != len(words):
            return None
        return self._values(ids, np.r_[0, at[:-1] + 1], at + 1) if last else self._values(ids, at, np.r_[at[1:], len(ids)])

    def _encoded(self, pieces: list[str], lead: str) -> Iterator[tuple[str, bytes]]:
        """Each piece with the value of the ids of ``lead`` and the piece."""
        if lead == " " and self.borders:
            words = [p for p in pieces if p.isalpha()]
            values = self._encoded_words(words) if words else None
            if values is not None:
                yield from zip(words, values, strict=True)
                pieces = [p for p in pieces if not p.isalpha()]
        mark, id = self.mark or ("", -1)
        joined = [p for p in pieces if mark and mark not in p]
        single = [p for p in pieces if not mark or mark in p]
        for words, size in ((joined, WORDS_AT_ONCE), (single, 1)):
            groups = [words[k : k + size] for k in range(0, len(words), size)]
            texts = [lead + (mark + lead).join(group) for group in groups]
            for group, encoding in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                ids = np.array(encoding.ids, np.uint32)
                ends = np.r_[np.flatnonzero(ids == id) if len(group) > 1 else [], len(ids)].astype(np.int64)
                yield from zip(group, self._values(ids, np.r_[0, ends[:-1] + 1], ends), strict=True)

    def _learn(self, known: dict[str, bytes], pieces: set[str], lead: str) -> dict[str, bytes]:
        """Encode the pieces that aren't known; returns the table, which has all of them until it learns again."""
        for piece in self.long.pop(lead, []):
            known.pop(piece, None)
        new = pieces.difference(known)
        if len(known) + len(new) > MOST_WORDS:
            known.clear()
            new = pieces
        self.long[lead] = [p for p in new if len(p) > LONGEST]
        new = list(new)
        for low in range(0, len(new), 4096):
            known.update(self._encoded(new[low : low + 4096], lead))
        return known

    def _forget(self) -> None:
        """An empty table: hashes of pieces in ascending order, and where the ids of each lie."""
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int32), np.zeros(0, f"<u{self.width}")

    def _add(self, keys: np.ndarray, pieces: list[str]) -> None:
        """Encode pieces that aren't in the table."""
        spaced = dict(self._encoded([p[1:] for p in pieces if p[:1] == " "], " "))
        others = dict(self._encoded([p for p in pieces if p[:1] != " "], ""))
        values = [spaced[p[1:]] if p[:1] == " " else others[p] for p in pieces]
        sizes = np.array([len(v) for v in values], np.int64) // self.width
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.places = np.insert(self.places, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.r_[self.ids, np.frombuffer(b"".join(values), self.ids.dtype)]

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; null is an empty text. Special tokens are found in texts, none is added."""
        if len(self.keys) > MOST_WORDS or len(self.ids) > MOST_IDS:
            self._forget()
        data, bounds = text_buffers(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        raw = data.tobytes()
        # The text of a special token may hold a mark after a letter.
        start = find_pieces(data, bounds, self.borders is not None and not any(t.encode() in raw for t in self.added))
        end = np.r_[start[1:], len(data)]
        keys, first, piece = np.unique(hash_runs(data, start, end), return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        if len(new):
            spans = zip(start[first[new]].tolist(), end[first[new]].tolist())
            self._add(keys[new], [raw[a:b].decode() for a, b in spans])
        slot = np.searchsorted(self.keys, keys)
        sizes = self.sizes[slot][piece].astype(np.int64)
        ends = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.repeat(self.places[slot][piece] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        cuts = (ends[np.searchsorted(start, bounds)] * self.width).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def word_encoder(path: str, width: int = 4) -> WordEncoder:
    """One encoder for each Python worker."""
    return WordEncoder(path, width)
