"""Group rare spellings with the frequent word that differs from them by one letter.

Two words that differ by one letter share their first or their last half. Words are dealt to
cells by these halves and compared there with a bit-sliced index: for each position and letter
one bit per word of the cell. Reading another word letter by letter, a few bitwise operations on
whole rows of the index keep two sets up to date for 64 words at a time: those equal so far, and
those with one difference so far (for an extra letter, looked up one position further on).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import map_frames, staged

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letters that one cell holds at most; halves with more words are split over several cells.
CELL_LETTERS = 200_000
#: Small cells are compared together up to about this many words.
BLOCK_WORDS = 1_024
#: 64-bit groups that one step of the comparison handles at most.
STEP_GROUPS = 1 << 18


def letter_words(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters of each text, A to Z in lower case, with its doc_id."""
    folded = F.translate(F.col("text"), CAPITALS, CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(folded, F.lit(LETTERS), F.lit(0))).alias("word"))


def _slices(letters: np.ndarray, kinds: int) -> np.ndarray:
    """Bits [letter, word] of one position, 64 words to a group."""
    bits = np.zeros((kinds, -(-len(letters) // 64) * 64), bool)
    bits[letters, np.arange(len(letters))] = True
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def one_letter_apart(words: np.ndarray, size: int, asks: np.ndarray,
                     known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (a, b) of places in ``words`` whose words differ by one letter.

    ``words`` have ``size`` or ``size`` + 1 letters; ``a`` is among the places ``asks``, which
    hold words of ``size`` letters, and ``b`` among the places ``known``.
    """
    spelled = words.astype(f"<U{size + 1}").view(np.uint32).reshape(len(words), size + 1)
    kinds, letters = np.unique(spelled, return_inverse=True)
    letters = letters.reshape(spelled.shape)
    index = [_slices(letters[known, p], len(kinds)) for p in range(size + 1)]
    longer = spelled[known, size] != 0
    equal_size, longer_size = _slices(longer.astype(int), 2)
    groups = len(equal_size)
    found = []
    for first in range(0, len(asks), max(1, STEP_GROUPS // groups)):
        some = asks[first:first + max(1, STEP_GROUPS // groups)]
        same = np.full((len(some), groups), ~np.uint64(0))
        replaced, extra = np.zeros_like(same), np.zeros_like(same)
        for p in range(size):
            here = index[p][letters[some, p]]
            extra = (extra | same) & index[p + 1][letters[some, p]]
            replaced = (replaced & here) | (same & ~here)
            same &= here
        near = (replaced & equal_size) | ((extra | same) & longer_size)
        row, group = np.nonzero(near)
        bits = np.unpackbits(near[row, group].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        hit, bit = np.nonzero(bits)
        found.append((some[row[hit]], known[group[hit] * 64 + bit]))
    return (np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])) if found else (
        np.empty(0, int), np.empty(0, int))


def _near_in_block(block: pd.DataFrame) -> pd.DataFrame:
    """Per word of some whole cells: its near words there, their number and the most frequent."""
    size, ends = int(block["size"].iloc[0]), bool(block["ends"].iloc[0])
    words = block["word"].to_numpy(dtype=f"<U{size + 1}")
    lengths = np.char.str_len(words)
    a, b = one_letter_apart(words, size, np.flatnonzero(block["asks"].to_numpy() & (lengths == size)),
                            np.flatnonzero(block["known"].to_numpy()))
    cell = block["cell"].to_numpy()
    meets = cell[a] == cell[b]
    if ends:  # Pairs with the same first half have met in its cell.
        half = words.astype(f"<U{max(1, size // 2)}")
        meets &= half[a] != half[b]
    a, b = a[meets], b[meets]
    longer = lengths[b] > size
    word, near = np.concatenate((a, b[longer])), np.concatenate((b, a[longer]))
    n = block["n"].to_numpy()
    order = np.lexsort((words[near], -n[near], word))
    word, near = word[order], near[order]
    which, first, count = np.unique(word, return_index=True, return_counts=True)
    best = near[first]
    return pd.DataFrame({"word": words[which], "n_near": count, "form": words[best], "form_n": n[best]})


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = pd.DataFrame()
    for frame in frames:
        held = pd.concat((held, frame), ignore_index=True) if len(held) else frame
        # Whole cells of one kind make a block; the last cell may go on in the next frame.
        kind = held[["size", "ends"]].to_numpy()
        cell = held["cell"].to_numpy()
        change = np.any(kind[1:] != kind[:-1], axis=1)
        edges = np.flatnonzero(change | (cell[1:] != cell[:-1])) + 1
        start = 0
        for edge in edges:
            if change[edge - 1] or edge - start >= BLOCK_WORDS:
                yield _near_in_block(held.iloc[start:edge])
                start = edge
        held = held.iloc[start:]
    if len(held):
        yield _near_in_block(held)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Words (word, n) that have others one letter apart: how many, and the most frequent one.

    Of equally frequent ones the first in code-point order counts. Each pair meets in exactly one
    cell: the shorter word's length, then the first half if they share it, else the last.
    """
    size, length = F.col("size"), F.length("word")
    half = F.floor(size / 2).cast("int")
    dealt = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where("size > 0")
    dealt = dealt.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("ends"))
    part = F.when(F.col("ends"), F.right("word", size - half)).otherwise(F.left("word", half))
    dealt = staged(dealt.withColumn("half", part), "halves")
    key = ["size", "ends", "half"]
    crowded = (dealt.groupBy(*key).agg(F.count("*").alias("words"))
               .withColumn("parts", F.least("words", F.ceil(F.col("words") * size / CELL_LETTERS)))
               .where("parts > 1").drop("words"))
    # Every part of a crowded half asks every part, each in a cell of its own.
    split = (dealt.join(crowded, key, "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("word"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    place = F.explode(F.when(F.col("own") == F.col("other"), F.array(F.struct(
        F.lit(True).alias("asks"), F.lit(True).alias("known"), F.col("own").alias("x"), F.col("own").alias("y"))))
        .otherwise(F.array(
            F.struct(F.lit(True).alias("asks"), F.lit(False).alias("known"),
                     F.col("own").alias("x"), F.col("other").alias("y")),
            F.struct(F.lit(False).alias("asks"), F.lit(True).alias("known"),
                     F.col("other").alias("x"), F.col("own").alias("y")))))
    cells = split.select("*", place.alias("at")).select(
        "word", "n", "size", "ends", "at.asks", "at.known", F.xxhash64(*key, "at.x", "at.y").alias("cell"))
    found = map_frames(cells.repartition("size", "ends", "cell").sortWithinPartitions("size", "ends", "cell"),
                       _compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n")))


def final_forms(forms: DataFrame, rounds: int) -> DataFrame:
    """Follow each word's form to the last one; ``rounds`` doublings reach 2 ** rounds steps."""
    known = staged(forms.select("word", F.col("form").alias("root")), "roots")
    for _ in range(rounds):
        further = known.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        known = staged(known.join(further, F.col("root") == F.col("_word"), "left")
                       .select("word", F.coalesce("_root", "root").alias("root")), "roots")
    return known


def group_spellings(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The distinct values of ``word`` with their likely right form, one row each.

    Words shorter than ``min_length`` or rarer than ``min_count`` are left out, null ones too.
    ``n`` is a word's number of occurrences and ``n_near`` that of the words one letter apart. The
    most frequent of those is its ``form`` if it occurs at least ``ratio`` times as often, and
    ``root`` is the end of the chain of forms, the word itself if it has none.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that every chain of forms ends")
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = staged(counted.where(F.col("n") >= min_count), "vocabulary")
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    fits = F.col("form_n") >= ratio * F.col("n")
    rated = staged(near.select("word", F.when(fits, F.col("form")).alias("form"), "n",
                               F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               F.when(fits, F.col("form_n")).alias("form_n")), "forms")
    # Each step of a chain multiplies the number of occurrences by the ratio, which bounds it.
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(most, ratio)))
    roots = final_forms(rated.where("form IS NOT NULL"), math.ceil(math.log2(steps)))
    return rated.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
