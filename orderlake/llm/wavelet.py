"""Token ids on disk as wavelet matrices.

A shard holds the ids of consecutive documents as one bit-plane per bit of the largest id,
with running counts of set bits. Any position can be read, any id counted in a range and
any occurrence located from the compressed planes alone, without decoding the shard. Each
shard is one row of a Parquet table, so shards live in any store that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import NO_ID, map_frames, read_table, whole_id
from orderlake.llm.tokens import END_ID, vocabulary_path, word_encoder
from orderlake.session import fresh_workspace

#: Ids per shard; a longer document has a shard of its own.
SHARD_TOKENS = 1_000_000
#: Bits between two stored counts.
BLOCK = 512

SHARDS = ("first_id long, doc_ids binary, has_id binary, lengths binary, n_tokens long, bits int, "
          "planes binary, counts binary")


class WaveletMatrix:
    """Access, rank and select over a sequence of ids stored as bit-planes."""

    def __init__(self, size: int, bits: int, planes: bytes, counts: bytes):
        self.size, self.bits = size, bits
        self.planes = np.frombuffer(planes, np.uint8).reshape(bits, -1)
        self.counts = np.frombuffer(counts, "<u4").reshape(bits, -1)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Most significant bit first; each plane deals the ids of the next: zeros, then ones."""
        bits = max(1, int(ids.max(initial=0)).bit_length())
        width = -(-len(ids) // BLOCK) * BLOCK // 8
        planes = np.zeros((bits, width), np.uint8)
        for level in range(bits):
            ones = (ids >> ids.dtype.type(bits - 1 - level)) & ids.dtype.type(1) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[level, :len(packed)] = packed
            ids = np.concatenate((ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))))
        per_block = np.bitwise_count(planes).reshape(bits, -1, BLOCK // 8).sum(2, dtype=np.int64)
        counts = np.zeros((bits, per_block.shape[1] + 1), "<u4")
        counts[:, 1:] = np.cumsum(per_block, 1)
        return cls(len(ids), bits, planes.tobytes(), counts.tobytes())

    def _ones(self, level: int, position: int) -> int:
        """Set bits before a position of a plane."""
        block = position // BLOCK
        row = self.planes[level]
        whole = row[block * BLOCK // 8:position // 8]
        last = int(row[position // 8]) & ((1 << position % 8) - 1) if position % 8 else 0
        return int(self.counts[level, block]) + int(np.bitwise_count(whole).sum()) + last.bit_count()

    def _zeros(self, level: int) -> int:
        return self.size - int(self.counts[level, -1])

    def access(self, position: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(self.bits):
            bit = int(self.planes[level, position // 8]) >> position % 8 & 1
            before = self._ones(level, position)
            position = self._zeros(level) + before if bit else position - before
            value = value << 1 | bit
        return value

    def count(self, value: int, start: int, end: int) -> int:
        """Occurrences of an id in positions start to end - 1."""
        first, last = self._range(value, start, end)
        return last - first

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        if value >> self.bits:
            return 0, 0
        for level in range(self.bits):
            low, high = self._ones(level, start), self._ones(level, end)
            if value >> (self.bits - 1 - level) & 1:
                start, end = self._zeros(level) + low, self._zeros(level) + high
            else:
                start, end = start - low, end - high
        return start, end

    def locate(self, value: int, nth: int) -> int:
        """Position of the nth occurrence of an id, from 0; IndexError if there is none."""
        first, last = self._range(value, 0, self.size)
        if not 0 <= nth < last - first:
            raise IndexError(f"id {value} has no occurrence {nth}")
        position = first + nth
        for level in reversed(range(self.bits)):
            one = value >> (self.bits - 1 - level) & 1
            position = self._select(level, one, position - self._zeros(level) * one)
        return position

    def _select(self, level: int, bit: int, nth: int) -> int:
        """Position of the nth set (or unset) bit of a plane."""
        ones = self.counts[level].astype(np.int64)
        held = ones if bit else np.arange(len(ones)) * BLOCK - ones
        block = int(np.searchsorted(held, nth, side="right")) - 1
        inside = np.unpackbits(self.planes[level, block * BLOCK // 8:(block + 1) * BLOCK // 8],
                               bitorder="little")
        return block * BLOCK + int(np.flatnonzero(inside == bit)[nth - int(held[block])])

    def decode(self) -> np.ndarray:
        """All ids in order: the planes' deals are undone from the last to the first."""
        dtype = np.uint16 if self.bits <= 16 else np.uint32
        ids = np.zeros(self.size, dtype)
        for level in reversed(range(self.bits)):
            ones = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            zeros = self._zeros(level)
            dealt = np.empty_like(ids)
            dealt[np.flatnonzero(~ones)] = ids[:zeros]
            dealt[np.flatnonzero(ones)] = ids[zeros:] | dtype(1 << (self.bits - 1 - level))
            ids = dealt
        return ids


def encode_shards(docs: DataFrame, shard_tokens: int = SHARD_TOKENS,
                  vocabulary: str | None = None) -> DataFrame:
    """One row per shard of ``docs`` (doc_id, text), in ascending doc_id, nulls first.

    Every document is its ids and an end id; null texts are empty. Documents are dealt to
    tasks by ranges of doc_id before they are encoded, so that only ids are compared.
    """
    path = vocabulary_path(vocabulary)

    def shard(doc_ids: list, parts: list[np.ndarray]) -> dict:
        matrix = WaveletMatrix.build(np.concatenate(parts))
        known = np.array(doc_ids) != NO_ID
        numbers = np.where(known, doc_ids, 0).astype("<i8")
        return {"first_id": int(numbers[0]) if known[0] else None, "doc_ids": numbers.tobytes(),
                "has_id": np.packbits(known).tobytes(),
                "lengths": np.array([len(p) for p in parts], "<i8").tobytes(),
                "n_tokens": matrix.size, "bits": matrix.bits,
                "planes": matrix.planes.tobytes(), "counts": matrix.counts.tobytes()}

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(path)
        end = encoder.dtype.type(END_ID)
        doc_ids, parts, size = [], [], 0

        def frame() -> pd.DataFrame:
            return pd.DataFrame([shard(doc_ids, parts)]).astype({"first_id": "Int64"})

        for batch in frames:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode(text), end)
                if parts and size + len(ids) > shard_tokens:
                    yield frame()
                    doc_ids, parts, size = [], [], 0
                doc_ids.append(doc_id)
                parts.append(ids)
                size += len(ids)
        if parts:
            yield frame()

    ordered = (docs.select(whole_id().alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return map_frames(ordered, encode, SHARDS)


def write_shards(docs: DataFrame, path: str, shard_tokens: int = SHARD_TOKENS,
                 vocabulary: str | None = None) -> None:
    """Write the shards of ``docs`` as a Parquet table at a new path."""
    encode_shards(docs, shard_tokens, vocabulary).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode the shards at a path: per document, where its ids start, how many, their crc32."""
    shards = (spark.read.schema(SHARDS).parquet(path)
              .withColumn("file", F.col("_metadata.file_path"))
              .withColumn("row", F.col("_metadata.row_index")))
    # Shards are many thousand tokens each: their running count is a small table.
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first(), "file", "row").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = shards.select("file", "row", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
                           .alias("before"))

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for s in frame.itertuples():
                ids = WaveletMatrix(s.n_tokens, s.bits, s.planes, s.counts).decode().astype("<u4")
                doc_ids, lengths = np.frombuffer(s.doc_ids, "<i8"), np.frombuffer(s.lengths, "<i8")
                known = np.unpackbits(np.frombuffer(s.has_id, np.uint8), count=len(doc_ids))
                ends = np.cumsum(lengths)
                yield pd.DataFrame({
                    "file": s.file, "row": s.row,
                    "doc_id": pd.array(doc_ids, "Int64").copy() if known.all()
                    else pd.array([int(d) if k else None for d, k in zip(doc_ids, known)], "Int64"),
                    "inside": ends - lengths, "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, lengths)]})

    documents = map_frames(shards, decode, "file string, row long, doc_id long, inside long, "
                                           "n_tokens long, ids_crc32 long")
    return documents.join(starts, ["file", "row"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def token_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents into wavelet shards and read every document back from them."""
    path = fresh_workspace(spark, "token-shards")
    write_shards(read_table(spark, base_dir, "documents"), path)
    return read_documents(spark, path)
