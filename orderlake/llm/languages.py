"""Tell languages apart by character models.

Each language has an interpolated Kneser-Ney model of characters, fitted on a bounded
sample of labelled texts. The logarithms of its probabilities stand beside one sorted array
of n-gram hashes, so a text is scored by binary search. The language with the lowest
cross-entropy per character wins; a text whose cross-entropy lies far above what the
language's own texts reach is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.llm.arrays import mix
from orderlake.llm.common import map_batches, read_table

ORDER = 4
#: The sample has this many texts of each language at most, of this many characters at most.
#: A third of them only set the limits for rejection.
SAMPLE_TEXTS = 400
SAMPLE_CHARACTERS = 20_000
DISCOUNT = 0.75
UNKNOWN = "und"
#: Characters scored at a time.
SLICE = 1_000_000
SPACE = ord(" ")

#: Letters in lower case by code point; everything else is 0. Later planes have no letters.
LETTERS = np.array([ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else 0
                    for c in map(chr, range(1 << 18))], np.uint32)


def letters(text: str | None) -> np.ndarray:
    """Code points in lower case; each run of other characters is one space, also at the ends."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")
    folded = LETTERS[np.minimum(codes, len(LETTERS) - 1)]
    padded = np.concatenate(([0], folded, [0])).astype(np.uint32)
    keep = np.append(True, (padded[1:] != 0) | (padded[:-1] != 0))
    padded = padded[keep]
    padded[padded == 0] = SPACE
    return padded


def gram_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n characters."""
    out = np.zeros(max(0, len(codes) - n + 1), np.uint64)
    for k in range(n):
        out = out * np.uint64(0x100000001B3) + codes[k:len(codes) - n + 1 + k].astype(np.uint64) + np.uint64(1)
    return mix(out + np.uint64(n))


class LanguageModels:
    """Kneser-Ney models of several languages over shared n-gram tables."""

    def __init__(self, languages: list[str], texts: dict[str, list[np.ndarray]]):
        self.languages = languages
        #: By order n: sorted hashes of the n-grams seen in any language, and for each one
        #: log P(last character | the others) and the weight of the next lower order after it.
        self.hashes: list[np.ndarray] = []
        self.logs: list[np.ndarray] = []
        self.backs: list[np.ndarray] = []
        self._fit({k: np.concatenate(v) for k, v in texts.items()})
        self.limits = np.zeros((len(languages), 2))
        self.margin = REJECT_MARGIN

    def _fit(self, streams: dict[str, np.ndarray]) -> None:
        count = len(self.languages)
        windows = {}
        for name, codes in streams.items():
            grams, at, seen = np.unique(gram_hashes(codes, ORDER), return_index=True,
                                        return_counts=True)
            windows[name] = (np.lib.stride_tricks.sliding_window_view(codes, ORDER)[at], seen)
        alphabet = len(np.unique(np.concatenate([c for c in streams.values()]))) + 1
        lower = np.full((1, count), 1.0 / alphabet)
        self.floor = np.log(1.0 / alphabet)
        for n in range(1, ORDER + 1):
            parts = []
            for name in self.languages:
                rows, seen = windows[name]
                if n < ORDER:  # lower orders count the different characters before an n-gram
                    longer = rows[:, ORDER - n - 1:]
                    _, first = np.unique(gram_rows(longer), return_index=True)
                    rows, seen = longer[first, 1:], np.ones(len(first))
                key, first, place = np.unique(gram_rows(rows[:, -n:]), return_index=True,
                                              return_inverse=True)
                parts.append((key, rows[first][:, -n:], np.bincount(place, seen)))
            hashes, first = np.unique(np.concatenate([p[0] for p in parts]), return_index=True)
            grams = np.concatenate([p[1] for p in parts])[first]
            counts = np.zeros((len(hashes), count))
            for k, (key, _, seen) in enumerate(parts):
                counts[np.searchsorted(hashes, key), k] = seen
            contexts, context = np.unique(gram_rows(grams[:, :-1]), return_inverse=True)
            total = np.stack([np.bincount(context, counts[:, k]) for k in range(count)], 1)
            kinds = np.stack([np.bincount(context, counts[:, k] > 0) for k in range(count)], 1)
            with np.errstate(divide="ignore", invalid="ignore"):
                back = np.where(total > 0, DISCOUNT * kinds / total, 1.0)
                own = np.where(total[context] > 0,
                               np.maximum(counts - DISCOUNT, 0) / total[context], 0.0)
            shorter = (np.searchsorted(self.hashes[-1], gram_rows(grams[:, 1:])) if n > 1
                       else np.zeros(len(grams), np.int64))
            lower = own + back[context] * lower[shorter]
            if n > 1:  # the weight belongs to the context, an (n - 1)-gram
                weights = np.ones((len(self.hashes[-1]), count))
                at = np.minimum(np.searchsorted(self.hashes[-1], contexts), len(weights) - 1)
                found = self.hashes[-1][at] == contexts
                weights[at[found]] = back[found]
                self.backs.append(np.log(weights).astype(np.float32))
            self.hashes.append(hashes)
            self.logs.append(np.log(lower).astype(np.float32))

    def score(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of each character after the first ORDER - 1, per language."""
        size = len(codes) - ORDER + 1
        out = np.zeros((max(0, size), len(self.languages)), np.float32)
        rest = np.arange(max(0, size))
        for n in range(ORDER, 0, -1):
            if not len(rest):
                break
            hashed = gram_hashes(codes, n)
            wanted = hashed[rest + ORDER - n]
            at = np.minimum(np.searchsorted(self.hashes[n - 1], wanted), len(self.hashes[n - 1]) - 1)
            found = self.hashes[n - 1][at] == wanted
            out[rest[found]] += self.logs[n - 1][at[found]]
            rest = rest[~found]
            if n > 1 and len(rest):  # unseen: weigh the context, then look up one order lower
                context = hashed_context(codes, n)[rest + ORDER - n]
                table = self.hashes[n - 2]
                at = np.minimum(np.searchsorted(table, context), len(table) - 1)
                known = table[at] == context
                out[rest[known]] += self.backs[n - 2][at[known]]
        out[rest] += self.floor
        return out

    def entropies(self, texts: list[np.ndarray]) -> np.ndarray:
        """Cross-entropy per character of each text and language, texts scored in slices."""
        total = np.zeros((len(texts), len(self.languages)))
        sizes = np.array([max(1, len(t) - 2) for t in texts])
        ahead = np.full(ORDER - 2, SPACE, np.uint32)  # a text begins after spaces
        held: list[tuple[int, np.ndarray]] = []

        def flush() -> None:
            if held:
                scores = self.score(np.concatenate([c for _, c in held]))
                start = 0
                for k, codes in held:  # windows that reach into the next text are left out
                    total[k] += scores[start:start + len(codes) - ORDER + 1].sum(0, dtype=float)
                    start += len(codes)
                held.clear()

        waiting = 0
        for k, text in enumerate(texts):
            codes = np.concatenate((ahead, text))
            for start in range(0, max(1, len(codes) - ORDER + 1), SLICE):
                held.append((k, codes[start:start + SLICE + ORDER - 1]))
                waiting += len(held[-1][1])
                if waiting > SLICE:
                    flush()
                    waiting = 0
        flush()
        return -total / sizes[:, None]

    def calibrate(self, texts: dict[str, list[np.ndarray]]) -> None:
        """Set each language's usual cross-entropy and its spread from texts kept aside.

        Short texts scatter more, so the spread is that of one character. The margin for
        rejection lies between the texts of known languages and the same texts scored as if
        their own language had not been learned.
        """
        entropies = [self.entropies(texts[name]) for name in self.languages]
        sizes = [np.array([len(t) for t in texts[name]], float) for name in self.languages]
        for k, size in enumerate(sizes):
            own = entropies[k][:, k]
            usual = np.average(own, weights=size)
            self.limits[k] = usual, np.sqrt(np.mean((own - usual) ** 2 * size))
        if len(self.languages) > 1:
            known = np.concatenate([self.excess(e, n) for e, n in zip(entropies, sizes)])
            foreign = np.concatenate([
                self.excess(np.where(np.arange(len(self.languages)) == k, np.inf, e), n)
                for k, (e, n) in enumerate(zip(entropies, sizes))])
            highest, lowest = np.quantile(known, 0.99), np.quantile(foreign, 0.1)
            self.margin = max(highest, (highest + lowest) / 2)

    def excess(self, entropy: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How far the lowest cross-entropy of each text lies above what its language allows."""
        usual, spread = self.limits[entropy.argmin(1)].T
        return entropy.min(1) - usual - REJECT_SPREADS * spread / np.sqrt(sizes)

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """lang_pred, score (0 to 1), entropy and rejected for each text."""
        codes = [letters(t) for t in texts]
        blank = np.array([not (c != SPACE).any() for c in codes])
        entropy = self.entropies(codes)
        best = entropy.argmin(1)
        sizes = np.array([len(c) for c in codes], float)
        # Characters depend on each other: evidence grows with the root of the length.
        margin = (entropy - entropy.min(1)[:, None]) * np.sqrt(sizes)[:, None]
        score = 1 / np.exp(-margin).sum(1)
        lowest = entropy.min(1)
        too_far = self.excess(entropy, sizes) > self.margin
        names = np.array(self.languages, object)[best]
        return pd.DataFrame({"lang_pred": np.where(blank, UNKNOWN, names),
                             "score": np.where(blank, 0.0, score),
                             "entropy": np.where(blank, np.nan, lowest),
                             "rejected": blank | too_far})


#: A text is rejected if its cross-entropy exceeds the language's usual one by this many
#: spreads (for its length) and a margin, which is this many nats if only one language is known.
REJECT_SPREADS = 6.0
REJECT_MARGIN = 0.5


def gram_rows(rows: np.ndarray) -> np.ndarray:
    """Hashes of n-grams given as rows of characters, equal to those of ``gram_hashes``."""
    out = np.zeros(len(rows), np.uint64)
    for k in range(rows.shape[1]):
        out = out * np.uint64(0x100000001B3) + rows[:, k].astype(np.uint64) + np.uint64(1)
    return mix(out + np.uint64(rows.shape[1]))


def hashed_context(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the first n - 1 characters of each n-gram."""
    return gram_hashes(codes[:-1], n - 1)


def fit_languages(labelled: DataFrame, seed: int = 0) -> LanguageModels | None:
    """Fit models on a sample of rows (text, lang); None if no row has letters and a label.

    The sample takes the different texts of each language in a random order that depends only
    on their content, up to SAMPLE_TEXTS texts of up to SAMPLE_CHARACTERS characters.
    """
    order = Window.partitionBy("lang").orderBy("key", "text")
    key = F.xxhash64(F.lit(seed), F.col("text"))
    share = labelled.where("lang is not null and text rlike '\\\\p{L}'").select(
        "lang", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"), key.alias("key"))
    sizes = {r["lang"]: r["count"] for r in share.select("lang", "key").distinct()
             .groupBy("lang").count().collect()}
    if not sizes:
        return None
    # Keep about twice the texts needed by their hash, so that little is sorted.
    wide = F.lit(None)
    for name, count in sizes.items():
        wide = F.when(F.col("lang") == name, F.lit(min(1.0, 3 * SAMPLE_TEXTS / count))).otherwise(wide)
    near = (share.where(F.pmod("key", F.lit(1_000_003)) <= wide * 1_000_003)
            .dropDuplicates(["lang", "key"]))
    rows = (near.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= SAMPLE_TEXTS)
            .select("lang", "nth", "text").orderBy("lang", "nth").collect())
    texts: dict[str, list[np.ndarray]] = {name: [] for name in sorted(sizes)}
    for row in rows:
        texts[row["lang"]].append(letters(row["text"]))
    aside = {k: v[2::3] or v for k, v in texts.items()}
    models = LanguageModels(list(texts), {k: [t for n, t in enumerate(v) if n % 3 != 2]
                                          for k, v in texts.items()})
    models.calibrate(aside)
    return models


def predict_batch(models: LanguageModels | None, texts: list[str | None]) -> pd.DataFrame:
    """Predictions for a list of texts; without models every text is rejected."""
    if models is None:
        return pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "entropy": np.nan,
                             "rejected": True}, index=range(len(texts)))
    return models.predict(texts)


def identify(docs: DataFrame, models: LanguageModels | None, text_column: str = "text") -> DataFrame:
    """Replace the text column by lang_pred, score, entropy and rejected.

    Texts that are null or have no letter are ``und`` and rejected; without models all are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)  # bounded by the sample
    rest = docs.drop(text_column, "lang_pred", "score", "entropy", "rejected")
    kept = rest.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = predict_batch(shared.value, batch.column(text_column).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept),
                 *[pa.array(found[c], from_pandas=True) for c in found]],
                names=[*kept, *found])

    added = "lang_pred string, score double, entropy double, rejected boolean"
    schema = StructType([*rest.schema, *StructType.fromDDL(added)])
    return map_batches(docs, predict, schema)


def keep_identified(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The rows whose language the models recognise, all columns unchanged.

    The models learn from a sample of the rows' own labels.
    """
    models = fit_languages(docs.select(F.col(text_column).alias("text"),
                                       F.col(lang_column).alias("lang")))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = predict_batch(shared.value, batch.column(text_column).to_pylist())
            yield batch.filter(pa.array(~found["rejected"].to_numpy(bool)))

    return map_batches(docs, keep, docs.schema)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """One fold of the documents, by the crc32 of the id as text, is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(True))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, by models that never saw the held-out ones."""
    docs = read_table(spark, base_dir, "documents")
    models = fit_languages(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    rows = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    return identify(rows, models).select("doc_id", "held_out", "lang_pred", "score", "rejected",
                                         "entropy")
