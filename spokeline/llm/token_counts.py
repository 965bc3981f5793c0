"""Token counts by a transducer over chunks of text.

The transducer reads words. Its state is the word begun so far, and leaving a word emits the number of its tokens; the
table of emissions is compiled from the tokenizer, each word once. A chunk of text can be read without knowing
the state it starts in: its map holds the text up to its first border, the tokens of the whole words inside, and
the word left open at its end. Maps compose associatively, so chunks are read independently and combined
pairwise, as in a parallel prefix scan.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.text_words import row_slices
from spokeline.llm.word_tokens import WORD_BORDER, WordEncoder, cut_words

#: Characters of a chunk.
CHUNK = 1 << 16
#: Tokens of a document that reach the limit of a training context.
LIMIT = 512


class ChunkMap(NamedTuple):
    """What a chunk does to the state: ``head`` continues the open word, ``tail`` is left open.

    ``tail`` is None when the chunk has no border and the whole of it continues the open word.
    """

    head: str
    tokens: int
    tail: str | None


class TokenCounter(WordEncoder):
    """Counts tokens word by word; the tables hold numbers in place of ids."""

    def _values(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[int]:
        return (ends - starts).tolist()

    def _sum(self, words: list[str]) -> int:
        table = self._learn(self.later, set(words), " ")
        return sum([table[w] for w in words])

    def read(self, chunk: str) -> ChunkMap:
        """The map of a chunk."""
        words = WORD_BORDER.split(chunk)
        return ChunkMap(words[0], self._sum(words[1:-1]), words[-1] if len(words) > 1 else None)

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two chunks that follow each other."""
        words = WORD_BORDER.split((left.head if left.tail is None else left.tail) + right.head)
        head = left.head
        if left.tail is None:
            head, words = words[0], words[1:]
        tail = right.tail
        if tail is None and words:
            tail = words.pop()
        return ChunkMap(head, left.tokens + self._sum(words) + right.tokens, tail)

    def count(self, texts: list[str | None]) -> list[int]:
        """The tokens of each text, with words learnt for all texts at once; null is an empty text."""
        short = [t or "" if len(t or "") <= CHUNK else "" for t in texts]
        cut = [cut_words(t) for t in short]
        later = self._learn(self.later, {w for words in cut for w in words[1:]}, " ")
        first = self._learn(self.first, {words[0] for words in cut}, "")
        out = [first[w[0]] + sum([later[x] for x in w[1:]]) for w in cut]
        for row, text in enumerate(texts):
            if text and len(text) > CHUNK:
                maps = [self.read(text[k : k + CHUNK]) for k in range(0, len(text), CHUNK)]
                while len(maps) > 1:
                    pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
                    maps = pairs + maps[len(pairs) * 2 :]
                (whole,) = maps
                head = self._learn(self.first, {whole.head}, "")[whole.head]
                out[row] = head + whole.tokens + (0 if whole.tail is None else self._sum([whole.tail]))
        return out


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text, without special tokens added; 0 for null and empty texts."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter, out = _counter(tokenizer), []
        for low, high in row_slices(texts):
            out += counter.count(texts.slice(low, high - low).to_pylist())
        return pa.array(out, pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (doc_id, text).

    Null texts count as empty. Repeated rows and null ids are counted like any other; other columns are ignored; an
    empty table gives an empty result.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
