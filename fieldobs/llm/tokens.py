"""Token ids of texts and greedy longest-match token counts, from the vocabulary files of public tokenizers."""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from fieldobs.session import ship_package

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = {"<|endoftext|>": 50256}
# How the vocabulary's byte-pair merges split a text first.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR_ID = 0
WORDS_REMEMBERED = 1 << 18
# A word with the space before it, as the vocabulary has most tokens that begin a word.
_WORD = re.compile(rb" ?[^ \t-\r]+")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names where the code runs."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a vocabulary file, one ``base64 id`` pair a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=read_vocabulary(path), special_tokens=END_OF_TEXT)


def document_ids(text: str | None, path: str) -> np.ndarray:
    """A text's token ids and the separator that ends every document; None counts as empty."""
    return np.append(encoder(path).encode_to_numpy(text or "", allowed_special="all"), np.uint32(SEPARATOR_ID))


class LongestMatch:
    """Counts the tokens of greedy longest-match splitting in one pass over a word's bytes.

    The vocabulary is a trie. Each node has a failure link, to the node that remains once the longest tokens are
    taken off the front of its string, and the number of tokens taken off on the way. Reading a word follows child
    links, or failure links where there is no child, and adds up those numbers; no token is ever built. A byte that
    no token begins with counts as a token of its own.
    """

    def __init__(self, vocabulary: Iterator[bytes] | dict[bytes, int]):
        child: list[dict[int, int]] = [{}]
        ends = {}
        for token in [*vocabulary, *(bytes([b]) for b in range(256))]:
            node = 0
            for byte in token:
                if byte not in child[node]:
                    child[node][byte] = len(child)
                    child.append({})
                node = child[node][byte]
            ends[node] = bool(node)
        self.child, self.failure, self.popped = child, [0] * len(child), [0] * len(child)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in child[parent].items():
                queue.append(node)
                if node in ends:
                    self.popped[node] = 1  # the whole string is a token: nothing remains
                    continue
                at, taken = self.failure[parent], self.popped[parent]
                while byte not in child[at]:
                    taken += self.popped[at]
                    at = self.failure[at]
                self.failure[node], self.popped[node] = child[at][byte], taken

    def count(self, word: bytes) -> int:
        child, failure, popped = self.child, self.failure, self.popped
        node = tokens = 0
        for byte in word:
            while byte not in child[node]:
                tokens += popped[node]
                node = failure[node]
            node = child[node][byte]
        while node:
            tokens += popped[node]
            node = failure[node]
        return tokens


@lru_cache(maxsize=2)
def word_counter(path: str):
    """The longest-match token count of a word, remembering the words met last."""
    return lru_cache(maxsize=WORDS_REMEMBERED)(LongestMatch(read_vocabulary(path)).count)


def longest_match_counts(documents: DataFrame, keep: list[str], folder: str | None = None) -> DataFrame:
    """``keep``, ``n_words`` and ``n_tokens`` of every row's whole ``text``.

    Words are runs of characters other than ASCII white space, as UTF-8 bytes; each, with a space just before it, is split
    greedily into the longest tokens of the vocabulary in ``folder``. Other white space is not counted. NULL, empty and blank
    texts have 0 of both.
    """
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = word_counter(vocabulary_path(folder))
        for batch in batches:
            words = [_WORD.findall((x.as_py() or "").encode("utf-8", "surrogatepass")) for x in batch.column(1)]
            columns = [batch.column(0), pa.array(map(len, words), pa.int64()), pa.array([sum(map(tokens_of, w)) for w in words], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["kept", "n_words", "n_tokens"])

    df = documents.selectExpr(f"struct({', '.join(f'`{c}`' for c in keep)}) AS kept", "text")
    schema = df.selectExpr("kept", "0L AS n_words", "0L AS n_tokens").schema
    return df.mapInArrow(count, schema).select("kept.*", "n_words", "n_tokens")
