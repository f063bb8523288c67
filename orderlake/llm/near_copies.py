"""Find texts that share most of their word 5-grams (chosen-path similarity join).

Each run follows one path per text: it samples a 5-gram that similar texts are likely to
share (the smallest under the run's hash), and texts that chose the same one meet. Sets
that are still large are split again on the next sampled 5-gram, to the end of the path. Runs are
repeated until a pair at the threshold is missed less often than the target recall allows.
All pairs of a set are compared: a large one is dealt into blocks, and each block meets every
other. A pair that shares sets in several runs is compared in the first of them only, so a
task can count similar texts and needs to write no more links than hold them together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.arrays import FOLDED, hash_windows, hash_words, mix, slices
from orderlake.llm.common import free_name, map_frames, number_rows, read_table, whole_id, with_null_ids
from orderlake.operators.components import connected_components
from orderlake.session import staged

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
#: Sampled 5-grams on a path.
DEPTH = 3
#: Sets of up to this many texts aren't split further.
SMALL = 40
#: A block of a set has about this many texts and 5-grams at most.
BLOCK_TEXTS = 4_000
BLOCK_GRAMS = 1_000_000
#: Sets whose texts agree on fewer of the sampled 5-grams than this aren't compared in full.
#: At the threshold, a pair falls below it once in tens of thousands of times.
LEAST_AGREEMENT = 0.45


def runs_needed(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """Runs after which a pair at the threshold has met, even if every set had to be split."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** DEPTH))


def shingles(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct hashes of each text's word 5-grams; a shorter text is one gram."""
    for _, part in slices(texts):
        words, bounds = hash_words(part, FOLDED)
        grams = hash_windows(words, WORDS)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= WORDS:
                yield np.unique(grams[start:end - WORDS + 1])
            else:
                yield hash_windows(words[start:end], end - start) if end > start else grams[:0]


def sketch_texts(docs: DataFrame, runs: int) -> DataFrame:
    """Per row (row, id, text): its set of 5-grams as a key, and the grams its paths sample."""
    factors = mix(np.arange(1, runs * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys, sizes, samples = [], [], []
            for grams in shingles(frame["text"].tolist()):
                keys.append(int(mix(grams).sum(dtype=np.uint64).view(np.int64)))
                sizes.append(len(grams))
                samples.append(np.array([(grams * f).min() >> np.uint64(32) for f in factors],
                                        "<u4").tobytes() if len(grams) else b"")
            yield pd.DataFrame({"row": frame["row"], "id": frame["id"],
                                "set_key": keys, "set_size": sizes, "sample": samples})

    return map_frames(docs, sketch, "row long, id long, set_key long, set_size long, sample binary")


def path_keys(texts: DataFrame, runs: int) -> DataFrame:
    """Rows (text, set_size, run, k1 to k3): the sets a text belongs to at each depth of each run."""

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sample = np.frombuffer(b"".join(frame["sample"]), "<u4").reshape(-1, runs, DEPTH)
            key = np.broadcast_to(np.arange(runs, dtype=np.uint64), sample.shape[:2])
            out = {"text": np.repeat(frame["text"].to_numpy(), runs),
                   "set_size": np.repeat(frame["set_size"].to_numpy(), runs),
                   "run": np.tile(np.arange(runs), len(frame))}
            for depth in range(DEPTH):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + sample[:, :, depth] + np.uint64(1))
                out[f"k{depth + 1}"] = key.ravel().view(np.int64)
            yield pd.DataFrame(out)

    return map_frames(texts, walk, "text long, set_size long, run int, "
                      + ", ".join(f"k{d + 1} long" for d in range(DEPTH)))


def final_sets(paths: DataFrame) -> DataFrame:
    """Rows (text, run, home, blocks): the set a text ends in, split until it is small or the path ends.

    Texts that are alone in a run have no row for it.
    """
    found, rest = [], staged(paths, "paths")
    blocks = F.least("n", F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("grams") / BLOCK_GRAMS)))
    for depth in range(1, DEPTH + 1):
        key = f"k{depth}"
        sizes = staged(rest.groupBy(key).agg(F.count("*").alias("n"), F.sum("set_size").alias("grams"))
                       .where("n > 1"), "set-sizes")
        met = rest.join(sizes, key)
        done = met if depth == DEPTH else met.where(F.col("n") <= SMALL)
        found.append(done.select("text", "run", F.col(key).alias("home"), blocks.cast("int").alias("blocks")))
        if depth < DEPTH:
            rest = staged(met.where(F.col("n") > SMALL).drop(key, "n", "grams"), "large-sets")
    members = found[0]
    for more in found[1:]:
        members = members.unionByName(more)
    return members


def meetings(members: DataFrame) -> DataFrame:
    """Rows (bucket, run, text, block, within): each two blocks of a set meet in one bucket.

    Texts of one block are compared with each other where ``within`` holds, in one bucket too.
    """
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")))
    return (members.withColumn("block", F.pmod(F.xxhash64("text"), "blocks").cast("int"))
            .withColumn("other", F.explode(other))
            .select(F.xxhash64("home", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"),
                    "run", "text", "block",
                    (F.col("other") == (F.col("block") + 1) % F.col("blocks")).alias("within")))


def gather(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per bucket with a list of each column, all in the same order."""
    return (rows.groupBy("bucket", "run").agg(F.collect_list(F.struct(*columns)).alias("m"))
            .select("run", *[F.col(f"m.{c}").alias(c) for c in columns]))


def first_meetings(homes: np.ndarray, run: int, block: np.ndarray, within: np.ndarray
                   ) -> Iterator[tuple[int, np.ndarray]]:
    """For each text of a bucket, the later ones it is to be compared with here."""
    homes = np.ascontiguousarray(homes[:, :run].T)
    for k in range(len(block) - 1):
        new = np.full(len(block) - k - 1, True) if within[k] else block[k + 1:] != block[k]
        for home in homes:
            new &= home[k + 1:] != home[k]
        yield k, np.flatnonzero(new) + k + 1


def likely_meetings(met: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``met`` whose text agrees on enough samples with another one of its bucket."""

    def agree(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = [pd.DataFrame(columns=["bucket", "run", "text", "block", "within"])]
            for row in frame.itertuples():
                if len(row.text) < 2:
                    continue
                samples = np.frombuffer(b"".join(row.sample), "<u4").reshape(len(row.text), -1)
                close = np.zeros(len(row.text), bool)
                for k, others in first_meetings(np.stack(row.homes), row.run, row.block, row.within):
                    if close[k]:
                        others = others[~close[others]]
                    alike = others[(samples[others] == samples[k]).mean(1) >= LEAST_AGREEMENT]
                    close[alike] = True
                    close[k] |= len(alike) > 0
                if close.any():
                    out.append(pd.DataFrame({"bucket": row.bucket[0], "run": row.run, "text": row.text[close],
                                             "block": row.block[close], "within": row.within[close]}))
            yield pd.concat(out[1:] or out)

    rows = met.join(texts.select("text", "sample", "homes"), "text")
    return map_frames(gather(rows, "bucket", "text", "block", "within", "sample", "homes"), agree,
                      "bucket long, run int, text long, block int, within boolean")


def gram_bits(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits per set; those of two sets have as many in common as the sets have members."""
    _, gram, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held > 1
    place = np.where(shared, np.cumsum(shared) - 1, -1)[gram]
    width = -(-max(1, int(shared.sum())) // 64) * 64
    bits = np.zeros((len(sets), width // 8), np.uint8)
    start = 0
    for k, members in enumerate(sets):
        own = place[start:start + len(members)]
        start += len(members)
        flags = np.zeros(width, bool)
        flags[own[own >= 0]] = True
        bits[k] = np.packbits(flags)
    return bits.view(np.uint64)


def compare_sets(met: DataFrame, texts: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Rows (a, b, n_links) of texts whose Jaccard similarity is high enough.

    Where a and b differ, they are linked; these links hold together all that are similar.
    Where they are equal, n_links more texts are similar to this one.
    """

    def load(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"text": frame["row"], "homes": frame["homes"], "grams": [
                np.unique((g >> np.uint64(32)).astype("<u4")).tobytes()
                for g in shingles(frame["text"].tolist())]})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.itertuples():
                if len(row.text) < 2:
                    continue
                sets = [np.frombuffer(g, "<u4") for g in row.grams]
                sizes = np.array([len(s) for s in sets])
                bits = gram_bits(sets)
                part, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
                for k, others in first_meetings(np.stack(row.homes), row.run, row.block, row.within):
                    shared = np.bitwise_count(bits[others] & bits[k]).sum(1, dtype=np.int64)
                    similar = others[shared >= threshold * (sizes[others] + sizes[k] - shared)]
                    links[k] += len(similar)
                    links[similar] += 1
                    joined, first = np.unique(part[similar], return_index=True)
                    new = joined != part[k]
                    if new.any():
                        out += [(row.text[k], b, 0) for b in row.text[similar[first[new]]]]
                        part[np.isin(part, joined)] = part[k]
                out += [(t, t, n) for t, n in zip(row.text, links) if n]
            yield pd.DataFrame(out, columns=["a", "b", "n_links"])

    met = staged(met, "meetings")
    wanted = met.select(F.col("text").alias("row")).distinct().join(
        texts.select(F.col("text").alias("row"), "homes"), "row")
    # A merge join at every size: how many texts are wanted grows with the table.
    loaded = docs.select("row", "text").join(wanted.hint("merge"), "row")
    sets = staged(map_frames(loaded, load, "text long, homes array<long>, grams binary"), "gram-sets")
    return map_frames(gather(met.join(sets, "text"), "text", "block", "within", "homes", "grams"), compare,
                      "a long, b long, n_links long")


def near_copy_classes(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The class of every row of a stored table: texts linked by similarity, also in chains.

    Columns: ``row``, ``id``, ``text_row`` (row that stands for all texts with the same
    5-grams), ``class_row`` and ``class_id`` (row and id of one member that names the
    class), ``n_links`` (other texts found similar to this one). Words are letters and digits
    without case. Texts without words, and null, are in a class of their own row.
    """
    runs = runs_needed(threshold, recall)
    rows = number_rows(docs.select(F.col(id_column).cast("long").alias("id"),
                                   F.col(text_column).alias("text")), "row")
    sketches = staged(with_null_ids(sketch_texts(rows.withColumn("id", whole_id("id")), runs), "id"), "sketches")
    sets = staged(sketches.where("set_size > 0").groupBy("set_key", "set_size")
                  .agg(F.coalesce(F.min(F.when(F.col("id").isNotNull(), F.col("row"))), F.min("row"))
                       .alias("text_row")), "texts")
    texts = staged(sketches.join(sets.select(F.col("text_row").alias("row")), "row")
                   .select(F.col("row").alias("text"), "id", "set_size", "sample"), "texts")
    members = staged(final_sets(path_keys(texts.select("text", "set_size", "sample"), runs)), "members")
    # The set of each run; where a text is alone, its own number, which no other has.
    homes = members.groupBy("text").agg(F.array(*[
        F.coalesce(F.max(F.when(F.col("run") == run, F.col("home"))), "text")
        for run in range(runs)]).alias("homes"))
    housed = staged(texts.select("text", "sample").join(homes, "text"), "homes")
    found = staged(compare_sets(likely_meetings(meetings(members), housed), housed, rows, threshold), "links")
    degrees = found.groupBy(F.col("a").alias("text")).agg(F.sum("n_links").alias("n_links"))
    classes = (connected_components(found.where("a != b")).select(F.col("id").alias("text"), "component")
               .join(degrees, "text")
               .join(texts.select(F.col("text").alias("component"), F.col("id").alias("class_id")),
                     "component"))
    named = staged(sets.join(classes, sets["text_row"] == classes["text"], "left").drop("text"),
                   "classes")
    # Texts that are linked to no other still share a class with their copies.
    own = texts.select(F.col("text").alias("text_row"), F.col("id").alias("own_id"))
    named = staged(named.join(own, "text_row"), "classes")
    return (sketches.select("row", "id", "set_key", "set_size")
            .join(named, ["set_key", "set_size"], "left")
            .select("row", "id", F.coalesce("text_row", "row").alias("text_row"),
                    F.coalesce("component", "text_row", "row").alias("class_row"),
                    F.when(F.col("component").isNotNull(), F.col("class_id"))
                    .when(F.col("text_row").isNotNull(), F.col("own_id"))
                    .otherwise(F.col("id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """One row of each class of a stored table, all columns unchanged."""
    row = free_name(docs, "row_number")
    kept = near_copy_classes(docs, **options).where("row = class_row").select(F.col("row").alias(row))
    return number_rows(docs, row).join(kept, row, "left_semi").select(*docs.columns)


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-copy class of every document and its number of links."""
    return near_copy_classes(read_table(spark, base_dir, "documents")).select(
        F.col("id").alias("doc_id"), "class_id", "n_links")
