"""Byte-level BPE: texts to token ids and back, by the ranks of a published vocabulary.

Encoding replays the merges over the vocabulary of a block of texts instead of text by
text. The distinct words of the block are laid out once as byte tokens; an inverted index
leads from the rank of a token pair to the positions where the pair stands. Ranks are then
taken in ascending order, each merge is applied at all positions of its pair, and only the
two neighbours of a merged position enter the index anew. Every word of every text then
looks up its ids, so the work of merging grows with new words and not with the text.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from dirloom.llm.common import documents, text_slices

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern published with the vocabulary.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOUBLE_SPACE = re.compile(r"\s\s")
# Memory of a task for the ids of chunks that it has met; beyond it the memory starts afresh.
REMEMBERED_BYTES = 96 << 20
# What Python adds to the two strings of a remembered chunk.
ENTRY_BYTES = 200


class Vocabulary:
    """Token bytes by id and the replay of merges over distinct words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.words = regex.compile(WORD_PATTERN)
        self.chunk_ids: dict[str, bytes] = {}
        self.remembered = 0
        pairs = {}
        # A longer token of a lower rank can begin or end with these, so that merging one
        # of them may let another merge go first.
        self.overtaken = np.zeros(max(self.token) + 1, bool)
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut], -1), ranks.get(token[cut:], -1)
                self.overtaken[[part for part in (left, right) if part > rank]] = True
                if left >= 0 and right >= 0:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[pair] for pair in self.pairs.tolist()], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the tokens that pairs join to; -1 for none."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.pair_ranks[at], -1)

    def replay(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Packed ids of each distinct word, by merging all words together in rank order."""
        ids = {word: np.array([self.ranks[word]], "<u4").tobytes() for word in words if word in self.ranks}
        words = [word for word in words if word not in ids]
        if not words:
            return ids
        # One slot per byte and an empty slot (-1) before, between and after the words.
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        starts = np.cumsum(sizes) - sizes + 1
        tokens = np.full(sizes.sum() + 1, -1, np.int64)
        word = np.repeat(np.arange(len(words) + 1), np.append(sizes, 1))
        filled = np.ones(len(tokens), bool)
        filled[0] = filled[starts + sizes - 1] = False
        tokens[filled] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
        # The inverted index: rank of a pair to the places of its left token. ``standing``
        # holds the rank of the pair that stands at a place now.
        standing = np.append(self.rank(tokens[:-1], tokens[1:]), -1)
        places = np.flatnonzero(standing >= 0)
        places = places[np.argsort(standing[places], kind="stable")]
        found, first = np.unique(standing[places], return_index=True)
        index = {rank: [part] for rank, part in zip(found.tolist(), np.split(places, first[1:]))}
        queue = list(index)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            parts = index.pop(rank)
            at = parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))
            at = at[standing[at] == rank]
            again = word[at[1:]] == word[at[:-1]]
            if again.any():
                if self.overtaken[rank]:
                    # One place per word; the rest waits for what this merge brings up.
                    again = np.append(False, again)
                    index[rank] = [at[again]]
                    heapq.heappush(queue, rank)
                    at = at[~again]
                else:
                    # Of places that overlap in a row, every other one merges.
                    chained = np.append(False, after[at[:-1]] == at[1:])
                    row = np.arange(len(at))
                    at = at[(row - np.maximum.accumulate(np.where(chained, 0, row))) % 2 == 0]
            if not len(at):
                continue
            right = after[at]
            end, left = after[right], before[at]
            tokens[at], tokens[right], standing[right] = rank, -1, -1
            after[at], before[end] = end, at
            # Only the pairs with the two neighbours are new.
            left = left[tokens[left] >= 0]
            standing[left] = self.rank(tokens[left], tokens[after[left]])
            standing[at] = self.rank(tokens[at], tokens[end])
            touched = np.concatenate((left, at))
            ranks = standing[touched]
            touched, ranks = touched[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            touched, ranks = touched[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for begin, stop in zip(cuts, cuts[1:]):
                if begin < stop:
                    new = int(ranks[begin])
                    if new not in index:
                        index[new] = []
                        heapq.heappush(queue, new)
                    index[new].append(touched[begin:stop])
        alive = tokens >= 0
        packed = tokens[alive].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word[alive], minlength=len(words) + 1))).tolist()
        return ids | {word: packed[begin:end] for word, begin, end in zip(words, [0, *ends], ends)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        # Each distinct chunk is held once, however often it stands in the texts.
        held: dict[str, str] = {}
        chunked = [[held.setdefault(chunk, chunk) for chunk in chunks(text)] for text in texts]
        new = held.keys() - self.chunk_ids.keys()
        if self.remembered > REMEMBERED_BYTES:
            self.forget()
            new = held.keys()
        split = {chunk: [word.encode() for word in self.words.findall(chunk)] for chunk in new}
        packed = self.replay(list(set().union(*split.values())))
        for chunk, words in split.items():
            ids = self.chunk_ids[chunk] = b"".join(map(packed.__getitem__, words))
            self.remembered += ENTRY_BYTES + len(chunk) + len(ids)
        return [b"".join(map(self.chunk_ids.__getitem__, parts)) for parts in chunked]

    def forget(self) -> None:
        """Give back the memory of the chunks met so far."""
        self.chunk_ids.clear()
        self.remembered = 0

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def chunks(text: str) -> list[str]:
    """Cut before each space that a visible character follows.

    The split pattern never matches across such a cut, so chunks can be split one by one.
    """
    if not text:
        return []
    first, *rest = regex.split(r" (?=\S)", text) if DOUBLE_SPACE.search(text) else text.split(" ")
    return [first, *map(" ".__add__, rest)] if first else list(map(" ".__add__, rest))


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def worker_vocabulary(file_name: str) -> Vocabulary:
    with open(SparkFiles.get(file_name), "rb") as lines:
        return Vocabulary(read_ranks(lines))


def with_token_ids(df: DataFrame, ranks_file: str, text: str = "text", decode: bool = False) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (packed little-endian uint32) of column ``text``.

    ``ranks_file`` names a tiktoken rank file on the Spark driver; it is sent to the
    executors once. ``decode`` adds ``decoded``, the bytes that the ids stand for. Texts
    that are null or empty have no tokens. Other columns pass through, except ones with
    the names of the added columns, which are replaced.
    """
    df.sparkSession.sparkContext.addFile(ranks_file)
    file_name = os.path.basename(ranks_file)
    added = {"n_tokens": T.LongType(), "token_ids": T.BinaryType()} | ({"decoded": T.BinaryType()} if decode else {})
    kept = df.drop(*added)
    # The text goes to the workers under a name of its own, so that it may be dropped there.
    schema = T.StructType(kept.schema.fields + [T.StructField(name, kind) for name, kind in added.items()])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = worker_vocabulary(file_name)
        try:
            for batch in text_slices(batches, text):
                ids = vocabulary.encode([value or "" for value in batch.column(text).to_pylist()])
                columns = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array(map(vocabulary.decode, ids), pa.binary()))
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])
        finally:
            # Spark keeps the worker for later tasks, also of other steps.
            vocabulary.forget()

    return kept.mapInArrow(encode, schema)


def token_digests(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Per document: token count and digests of its token ids and of the text they decode to.

    A null text counts as empty. ``vocabulary_dir`` defaults to the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks_file = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return with_token_ids(docs, ranks_file, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
