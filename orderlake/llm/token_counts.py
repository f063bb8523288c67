"""Count the tokens of whole texts by looking up their words, frequent ones first.

Most words of a corpus are a few thousand frequent ones. Their token counts go to every task
in one small table. A word outside it is encoded where it occurs and remembered by that worker.
No word is shuffled for counting; only each task's most frequent words are added up beforehand.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import free_name, map_frames, read_table, ship_package
from orderlake.llm.tokens import is_plain, vocabulary_path, word_encoder

#: Entries of the broadcast table, a few hundred kilobytes.
TABLE_WORDS = 20_000
#: Words that each task proposes for it; longer ones than WORD_BYTES are left to the cache.
TASK_WORDS = 5_000
WORD_BYTES = 32
#: A task that has met more kinds of words forgets the rare ones.
TASK_KINDS = 500_000


def frequent_words(docs: DataFrame, size: int = TABLE_WORDS) -> list[bytes]:
    """The words that occur most in all texts, ASCII letters in lower case.

    Words beyond a task's own TASK_WORDS most frequent may be counted too low. That changes
    which words are in the table, never a token count.
    """
    def propose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                found.update((text or "").encode("utf-8", "replace").lower().split())
                if len(found) > TASK_KINDS:
                    found = Counter(dict(found.most_common(TASK_KINDS // 10)))
        best = [(w, n) for w, n in found.most_common(TASK_WORDS) if len(w) <= WORD_BYTES]
        yield pd.DataFrame(best, columns=["word", "n"])

    words = map_frames(docs.select("text"), propose, "word binary, n long")
    best = words.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [bytes(r["word"]) for r in best.collect()]


class WordLengths(dict):
    """Token counts of words: a table of frequent ones, then the worker's own cache."""

    def __init__(self, table: dict[bytes, int], vocabulary: str):
        super().__init__(table)
        self.encoder = word_encoder(vocabulary)

    def __missing__(self, word: bytes) -> int:
        return len(self.encoder[word]) // self.encoder.dtype.itemsize

    def count(self, text: str | None) -> int:
        data = (text or "").encode("utf-8", "replace").lower()
        if is_plain(data):
            return sum(map(self.__getitem__, data.split()))
        return len(self.encoder.encode(text))


def count_tokens(docs: DataFrame, name: str = "n_tokens", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the number of tokens of each row's whole ``text`` in the column ``name``.

    The counts are those of the tokenizers library without added special tokens; strings of
    special tokens inside a text count as it reads them. A null or empty text has 0. Rows, also
    repeated ones, and other columns stay as they are; if ``name`` is taken, the new column gets
    underscores at its end. ``vocabulary`` is a file for that library that drops white space and
    ignores case; workers read it at the same path.
    """
    spark, path = docs.sparkSession, vocabulary_path(vocabulary)
    encoder = word_encoder(path)
    table = {w: len(encoder[w]) // encoder.dtype.itemsize for w in frequent_words(docs)}
    shared = spark.sparkContext.broadcast(table)
    ship_package(spark)

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordLengths(shared.value, path)
        for texts in batches:
            yield pd.Series([known.count(t) for t in texts], dtype="int64")

    return docs.withColumn(free_name(docs, name), lengths("text"))


def document_lengths(spark: SparkSession, base_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return count_tokens(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
