"""Remove passages that an earlier document already has, by level-wise doubling.

Repeated passages are looked for at a quarter of the wanted length first, at a few anchor
positions that any longer repeat must contain. Anchors found in two documents are extended
to twice that length, and those that still repeat to the full length, where every window
around them is compared. Only survivors of one level reach the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.arrays import PLAIN, hash_windows, hash_words, mix, slices
from orderlake.llm.common import map_frames, number_rows, read_table
from orderlake.session import staged

#: Length of a window in words.
WINDOW = 50
#: Stands for a missing id: such rows come after all others.
LAST = (1 << 63) - 1


def sliding_min(x: np.ndarray, n: int) -> np.ndarray:
    """Minimum of each run of n values."""
    width = 1
    while 2 * width <= n:
        x = np.minimum(x[:-width], x[width:])
        width *= 2
    return np.minimum(x[:len(x) - (n - width)], x[n - width:])


def find_anchors(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Positions and hashes of the anchors of several texts.

    Of the short runs inside each window, the one with the smallest hash is an anchor, so
    equal windows have equal anchors. Hashes: of the run, and of the runs twice as long that
    end and that begin with it (0 where the text has none).
    """
    short, double = -(-window // 4), -(-window // 2)
    spread = window - short + 1
    if len(words) < window:
        return (np.empty(0, np.int64), *[np.empty(0, np.uint64)] * 3)
    runs = hash_windows(words, short) | np.uint64(1)
    lowest = sliding_min(runs, spread)  # by window
    inside = np.zeros(len(lowest), bool)
    for start, end in zip(bounds[:-1], bounds[1:]):
        inside[start:max(start, end - window + 1)] = True
    lowest[~inside] = 0
    # A run is an anchor if it is the smallest of any window that holds it.
    reach = np.concatenate((np.zeros(spread - 1, np.uint64), lowest, np.zeros(spread - 1, np.uint64)))
    at = np.flatnonzero(~sliding_min(~reach, spread) == runs)
    doubles = hash_windows(words, double)
    text = np.searchsorted(bounds, at, side="right") - 1
    before, after = at + short - double, at
    left = np.where(before >= bounds[text], doubles[np.maximum(before, 0)], 0)
    right = np.where(after + double <= bounds[text + 1],
                     doubles[np.minimum(after, len(doubles) - 1)], 0)
    return at, runs[at], left.astype(np.uint64), right.astype(np.uint64)


def outline_texts(rows: DataFrame, window: int) -> DataFrame:
    """Per row (row, id, text): word count, a key of its word sequence, and its anchors."""

    def outline(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first, part in slices(frame["text"]):
                words, bounds = hash_words(part, PLAIN)
                at, *hashes = find_anchors(words, bounds, window)
                ends = np.searchsorted(at, bounds)
                keys, anchors = [], []
                for k, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                    keys.append(int(hash_windows(words[start:end], end - start)[0].view(np.int64))
                                if end > start else 0)
                    low, high = ends[k], ends[k + 1]
                    anchors.append(np.stack([(at[low:high] - start).astype(np.int64),
                                             *[h[low:high].view(np.int64) for h in hashes]], 1).tolist())
                here = frame.iloc[first:first + len(part)]
                yield pd.DataFrame({"row": here["row"].to_numpy(), "id": here["id"].to_numpy(),
                                    "n_words": np.diff(bounds), "sequence": keys, "anchors": anchors})

    return map_frames(rows, outline, "row long, id long, n_words long, sequence long, "
                                     "anchors array<array<long>>")


def repeated(runs: DataFrame, key: str) -> DataFrame:
    """Keys held by rows of two ids or more, and the smallest of the ids."""
    return staged(runs.groupBy(key).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                  .where("first_id < last_id").select(key, "first_id"), "repeated")


def surviving_anchors(texts: DataFrame) -> DataFrame:
    """Rows (row, at): anchors that repeat at both of the shorter lengths."""
    anchor = F.col("anchor")
    anchors = staged(texts.select("row", "id", F.explode("anchors").alias("anchor"))
                     .select("row", "id", anchor[0].alias("at"), anchor[1].alias("run"),
                             F.array(anchor[2], anchor[3]).alias("doubles")), "anchors")
    once = staged(anchors.join(repeated(anchors, "run"), "run")
                  .select("row", "id", "at", F.explode("doubles").alias("double"))
                  .where("double != 0"), "doubled")
    return once.join(repeated(once, "double"), "double").select("row", "at")


def repeated_windows(rows: DataFrame, anchors: DataFrame, window: int) -> DataFrame:
    """Rows (row, at): windows around the anchors that also start in a row of smaller id."""
    reach = window - -(-window // 4)

    def extend(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first, part in slices(frame["text"]):
                words, bounds = hash_words(part, PLAIN)
                full = hash_windows(words, window)
                for k, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                    here = frame.iloc[first + k]
                    marks = np.zeros(max(0, end - start - window + 1) + 1, np.int64)
                    at = np.asarray(here["at"])
                    np.add.at(marks, np.clip(at - reach, 0, len(marks) - 1), 1)
                    np.add.at(marks, np.clip(at + 1, 0, len(marks) - 1), -1)
                    near = np.flatnonzero(np.cumsum(marks[:-1]) > 0)
                    if len(near):
                        yield pd.DataFrame({"row": here["row"], "id": here["id"], "at": near,
                                            "full": full[start + near].view(np.int64)})

    places = anchors.groupBy("row").agg(F.collect_set("at").alias("at"))
    windows = staged(map_frames(rows.join(places, "row"), extend,
                                "row long, id long, at int, full long"), "windows")
    return windows.join(repeated(windows, "full"), "full").where("id > first_id").select("row", "at")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of a stored table (doc_id, text): the text without words an earlier row has.

    A word goes if it lies in a window of ``window`` words whose word sequence also starts in
    a row with a smaller doc_id. Rows without doc_id come last and don't count as earlier
    than each other, nor do repeated rows with one doc_id. Columns: ``doc_id``, ``n_words``,
    ``n_removed``, ``text`` (the words left, joined by one space; empty for null).
    """
    rows = number_rows(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"),
                                   "text"), "row")
    texts = staged(outline_texts(rows, window), "outlines")
    # Of equal word sequences only the earliest is searched; the others repeat it as a whole.
    first = staged(texts.where(F.col("n_words") >= window).groupBy("sequence", "n_words")
                   .agg(F.min("id").alias("first_id")), "sequences")
    known = texts.join(first, ["sequence", "n_words"])
    anchors = surviving_anchors(known.where("id = first_id").select("row", "id", "anchors"))
    parts = (repeated_windows(rows, anchors, window).groupBy("row")
             .agg(F.collect_list("at").alias("at")))
    whole = known.where("id > first_id").select("row", F.array(F.lit(-1)).alias("at"))
    removed = staged(parts.unionByName(whole), "removed")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes, gone, left = [], [], []
            for text, at in zip(frame["text"], frame["at"]):
                words = (text or "").encode("utf-8", "replace").split()
                sizes.append(len(words))
                if at is not None:
                    if at[0] < 0:
                        words = []
                    else:
                        marks = np.zeros(len(words) + 1, np.int64)
                        np.add.at(marks, at, 1)
                        np.add.at(marks, np.asarray(at) + window, -1)
                        stays = np.cumsum(marks[:-1]) == 0
                        words = [w for w, s in zip(words, stays.tolist()) if s]
                gone.append(sizes[-1] - len(words))
                left.append(b" ".join(words).decode())
            yield pd.DataFrame({"doc_id": frame["id"].astype("Int64").mask(frame["id"] == LAST),
                                "n_words": sizes, "n_removed": gone, "text": left})

    return map_frames(rows.join(removed, "row", "left"), cut,
                      "doc_id long, n_words long, n_removed long, text string")


def without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat earlier ones, and a digest of the rest."""
    return remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
