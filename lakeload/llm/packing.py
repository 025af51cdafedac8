"""Packing tokenised documents into training sequences of equal cost.

Attention makes a document's cost grow with the square of its length, so sequences with equally
many tokens can differ widely in cost. Documents are placed by descending length, each into the
cheapest sequence that still has room.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END = 1
#: Cost of a document of n tokens: LINEAR * n + n * n.
LINEAR = 4096
PIECE = pa.schema([
    ("key", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("token_ids", pa.binary()),
])


@lru_cache(maxsize=2)
def encoder(folder: str):
    """The byte-level vocabulary in ``folder``; one per worker process."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def place(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) for documents of the given token counts.

    As many sequences are opened as the tokens need. Documents longer than a sequence are first
    cut into full ones and a rest. By descending length, a piece goes to the cheapest sequence
    with room for it; if none has room, it fills the emptiest one and the remainder waits its
    turn. All sequences together have less than one sequence of padding.
    """
    count = -(-sum(lengths) // capacity)
    pieces = [(-min(capacity, n - at), doc, at) for doc, n in enumerate(lengths) for at in range(0, n, capacity)]
    heapq.heapify(pieces)
    room, cost = np.full(count, capacity), np.zeros(count)
    out = []
    while pieces:
        size, doc, start = heapq.heappop(pieces)
        fits = np.flatnonzero(room >= -size)
        best = int(fits[cost[fits].argmin()]) if len(fits) else int(room.argmax())
        length = min(-size, int(room[best]))
        out.append((doc, start, length, best, capacity - int(room[best])))
        room[best] -= length
        cost[best] += LINEAR * length + length * length
        if length < -size:
            heapq.heappush(pieces, (size + length, doc, start + length))
    return out


def pack(docs: DataFrame, tokenizer_dir: str, *, key: str = "doc_id", capacity: int = 2048, block_tokens: int = 1 << 20) -> DataFrame:
    """Tokenise ``text`` and pack it, one row per piece of a document.

    Returns ``key``, start (tokens of the document before the piece), length, doc_tokens,
    sequence_id, offset (place in the sequence) and token_ids (little-endian unsigned 32-bit).
    Every document ends with the id 1; NULL and empty texts have that id alone.

    Documents are packed where they are read, in blocks of about ``block_tokens`` tokens, so no
    text or token is shuffled, memory is bounded by a block, and padding stays under one sequence
    a block. The number of a sequence derives from its partition, so a repeated task over the same
    rows gives the same sequences. Repeated rows are packed as often as they occur; other columns
    are ignored.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = encoder(tokenizer_dir).encode, TaskContext.get().partitionId() << 36
        keys, tokens, size = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal first
            lengths = [len(t) for t in tokens]
            rows = place(lengths, capacity)
            doc, start, length, sequence, offset = (np.array(c, dtype="int64") for c in zip(*rows, strict=True))
            ids = [tokens[d][s : s + n].tobytes() for d, s, n, _, _ in rows]
            columns = [[keys[d] for d in doc], start, length, np.array(lengths)[doc], first + sequence, offset, ids]
            first += int(sequence.max()) + 1
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECE, strict=True)], schema=PIECE)

        for batch in batches:
            for k, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = encode(text or "", allowed_special="all")
                keys.append(k)
                tokens.append(np.array([*ids, END], dtype="<u4"))
                size += len(ids) + 1
                if size >= block_tokens:
                    yield flush()
                    keys, tokens, size = [], [], 0
        if keys:
            yield flush()

    rows = docs.select(F.col(key).cast("long").alias("key"), "text")
    kinds = "key long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
    return rows.mapInArrow(packed, kinds).withColumnRenamed("key", key)
