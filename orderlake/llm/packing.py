"""Pack documents into sequences of a fixed number of tokens.

Patterns of a few lengths that fill a sequence exactly are enumerated, and non-negative least
squares fits how often to use each one so that together they use up the histogram of lengths.
The counts are rounded up as far as the lengths suffice, which wastes no place, and patterns are
fitted again to what is left. What the last fit leaves over is packed best-fit, longest first. All of that works on the histogram, whose size is the
sequence length and doesn't grow with the corpus. Spark then hands each document, by its
rank among those of its length, a place in the plan.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import (map_frames, number_rows, rank_within, read_table, staged, whole_id,
                                  with_null_ids)
from orderlake.llm.tokens import END_ID, vocabulary_path, word_encoder

SEQUENCE_TOKENS = 4096
#: Patterns tried for each number of lengths in a fit, and the most lengths in one.
PATTERNS = 3000
PATTERN_LENGTHS = 12
#: Fits, each to what the earlier ones left, and the steps of each.
FITS = 2
STEPS = 200
ROWS_PER_BUCKET = 200_000

PIECES = ("row long, doc_id long, piece int, start long, length long, ids_crc32 long")


def cut_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS,
                  vocabulary: str | None = None) -> DataFrame:
    """Token counts of the pieces of every row of a stored table.

    A document is its token ids and an end id; only longer ones than ``capacity`` are cut,
    into full pieces and a last one. Null texts count as empty: one piece, the end id.
    A null doc_id is NO_ID here.
    """
    path = vocabulary_path(vocabulary)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(path)
        for frame in frames:
            out = []
            for row, doc_id, text in zip(frame["row"], frame["doc_id"], frame["text"]):
                ids = np.append(encoder.encode(text), encoder.dtype.type(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    out.append((row, doc_id, piece, start, len(part), zlib.crc32(part)))
            yield pd.DataFrame(out, columns=["row", "doc_id", "piece", "start", "length", "ids_crc32"])

    rows = number_rows(docs.select(whole_id().alias("doc_id"), "text"), "row")
    return map_frames(rows, cut, PIECES)


def patterns(histogram: np.ndarray, capacity: int, seed: int = 0) -> np.ndarray:
    """Rows of lengths that sum to ``capacity``, padded with 0.

    All lengths but one are drawn as often as the histogram has them; one that it has too fills the rest.
    """
    known = np.flatnonzero(histogram[1:]) + 1
    if not len(known):
        return np.zeros((0, PATTERN_LENGTHS), np.int64)
    draw = np.random.default_rng(seed)
    upto = np.cumsum(histogram[known])
    found = []
    for size in range(1, PATTERN_LENGTHS + 1):
        rows = np.zeros((PATTERNS, PATTERN_LENGTHS), np.int64)
        at = draw.integers(0, upto[-1], (PATTERNS, size - 1))
        rows[:, 1:size] = known[np.searchsorted(upto, at, side="right")]
        rows[:, 0] = capacity - rows.sum(1)
        rest = np.maximum(rows[:, 0], 0)
        found.append(rows[histogram[rest] * (rest > 0) > 0])
    return np.unique(np.sort(np.concatenate(found), 1), axis=0)


def fit_repeats(shapes: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Repeat counts >= 0 that bring the patterns' lengths nearest to the histogram.

    Non-negative least squares by accelerated projected gradient steps.
    """
    size = len(histogram)

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(shapes[:, k], x, size) for k in range(shapes.shape[1]))
        total[0] = 0
        return total

    # No eigenvalue of A'A exceeds the largest row sum of A times the largest column sum.
    step = 1 / (max(1.0, used(np.ones(len(shapes))).max()) * shapes.shape[1])
    x = ahead = np.zeros(len(shapes))
    pace = 1.0
    for _ in range(STEPS):
        rest = used(ahead) - histogram
        rest[0] = 0
        new = np.maximum(0, ahead - step * rest[shapes].sum(1))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / faster * (new - x)
        x, pace = new, faster
    return x


def plan_sequences(histogram: np.ndarray, capacity: int) -> np.ndarray:
    """Places for all pieces, by length and rank within the length.

    ``histogram[n]`` is the number of pieces of n tokens. Each row of the result is
    (length, first rank, pieces per sequence, first sequence, offset): pieces of that
    length, from that rank on, fill consecutive sequences from that offset.
    """
    left = histogram.astype(np.int64).copy()
    done = np.zeros_like(left)
    plan: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, each: int, first: int, count: int, offset: int) -> None:
        plan.append((length, int(done[length]), each, first, offset))
        done[length] += each * count
        left[length] -= each * count

    for fit in range(FITS):
        shapes = patterns(left, capacity, fit)
        repeats = fit_repeats(shapes, left.astype(float)) if len(shapes) else np.zeros(0)
        for k in np.argsort(-repeats, kind="stable"):
            if repeats[k] <= 0:
                break
            if not left[shapes[k][shapes[k] > 0]].all():
                continue
            lengths, each = np.unique(shapes[k][shapes[k] > 0], return_counts=True)
            count = int(min(np.ceil(repeats[k]), (left[lengths] // each).min()))
            if count < 1:
                continue
            offset = 0
            for length, n in zip(lengths.tolist(), each.tolist()):
                place(length, n, sequences, count, offset)
                offset += length * n
            sequences += count

    # Open sequences by free space, as runs of (first sequence, count).
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)
    spaces: list[int] = []

    def open_run(space: int, first: int, count: int) -> None:
        if space and count:
            if not free[space]:
                bisect.insort(spaces, space)
            free[space].append((first, count))

    for length in range(capacity, 0, -1):
        while left[length]:
            k = bisect.bisect_left(spaces, length)
            if k < len(spaces):
                space = spaces[k]
                first, count = free[space].pop()
                if not free[space]:
                    spaces.pop(k)
            else:
                space, first = capacity, sequences
                count = max(1, int(left[length]) // (capacity // length))
                sequences += count
            each = int(min(space // length, left[length]))
            fits = int(min(count, left[length] // each))
            place(length, each, first, fits, capacity - space)
            open_run(space - each * length, first, fits)
            if space < capacity:
                open_run(space, first + fits, count - fits)
            else:
                sequences -= count - fits
    return np.array(plan, np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored rows with a ``length`` up to capacity."""
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # capacity rows at most
        histogram[length] = count
    plan = plan_sequences(histogram, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    spread = max(1, -(-int(histogram.sum()) // ROWS_PER_BUCKET))
    bucket = F.pmod(F.xxhash64("doc_id", "row", "piece"), F.lit(spread))
    ranked = rank_within(pieces.withColumn("bucket", bucket), ["length"], "bucket",
                         [F.col("row"), F.col("piece")], "rank").drop("bucket")
    starts = (plan[:, 0] << 44) + plan[:, 1]

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length, rank = frame["length"].to_numpy(), frame.pop("rank").to_numpy()
            at = plan[np.searchsorted(starts, (length << 44) + rank, side="right") - 1]
            nth = rank - at[:, 1]
            frame["sequence_id"] = at[:, 3] + nth // at[:, 2]
            frame["offset"] = at[:, 4] + nth % at[:, 2] * length
            yield frame

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.drop("rank").schema)
    return map_frames(ranked, find, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS,
                   vocabulary: str | None = None) -> DataFrame:
    """A place in a sequence for every piece of every row of a stored table.

    Repeated rows are packed as often as they occur. An empty table gives no rows.
    """
    pieces = staged(cut_documents(docs, capacity, vocabulary), "pieces")
    return with_null_ids(pack_pieces(pieces, capacity)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
