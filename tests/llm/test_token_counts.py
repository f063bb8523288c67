"""Token counts against the tokenizers library."""

from __future__ import annotations

from collections import Counter

from orderlake.llm import token_counts, tokens

TEXTS = ["The cat, the dog.", "the THE The", None, "", " \n ", "DİĞER. İ, x\x00y \x00", "É É J̌ <|endoftext|> <|x", "💬💬 12.5 क़.",
         "word " * 100_000 + "x" * 50_000, "the cat, the dog.", "the cat, the dog."]


def test_counts_equal_the_library(spark):
    rows = [((1 << 60) + k if k % 4 else None, t, k, "en") for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_tokens long, lang string")
    library = tokens.word_encoder(tokens.vocabulary_path()).tokenizer
    want = Counter((d, k, len(library.encode(t or "", add_special_tokens=False).ids)) for d, t, k, _ in rows)
    got = token_counts.count_tokens(docs)
    assert got.columns == [*docs.columns, "n_tokens_"]
    assert Counter((r["doc_id"], r["N_tokens"], r["n_tokens_"]) for r in got.collect()) == want


def test_frequent_words_of_all_tasks(spark):
    docs = spark.createDataFrame([("b B a",), ("b a c",), ("d " * 3,), (None,)], "text string").repartition(3)
    assert token_counts.frequent_words(docs, 3) == [b"b", b"d", b"a"]
    assert token_counts.frequent_words(docs.limit(0)) == []
    assert token_counts.count_tokens(docs.limit(0)).count() == 0
