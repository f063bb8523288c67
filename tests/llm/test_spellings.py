"""Words one letter apart and their forms against plain comparisons."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from orderlake.llm import spellings


def apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_groups(counts: Counter, min_length: int, min_count: int, ratio: int) -> dict:
    held = {w: n for w, n in counts.items() if w and len(w) >= min_length and n >= min_count}
    forms, out = {}, {}
    for w, n in held.items():
        near = [v for v in held if apart(w, v)]
        best = min(near, key=lambda v: (-held[v], v), default=None)
        forms[w] = (best if best and held[best] >= ratio * n else None, len(near))
    for w, n in held.items():
        root = w
        while forms[root][0]:
            root = forms[root][0]
        form, near = forms[w]
        out[w] = (form, root, n, near, held[form] if form else None)
    return out


def made_up_words() -> list[str]:
    rng = random.Random(2)
    stems = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(4, 12))) for _ in range(60)]
    words = []
    for stem in stems:
        n = rng.choice([1, 5, 30, 200])
        words += [stem] * n
        for _ in range(12):
            at, letter = rng.randrange(len(stem)), rng.choice("abcdeéÿ")
            edited = rng.choice([stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1:]])
            words += [edited] * rng.choice([1, 5, 6, 30])
    words += ["z" * 3000] * 5 + ["z" * 3001] * 30 + ["aabbcc"] * 5 + ["aabbc"] * 9 + ["aabbccd"] * 25 + ["aabbccdd"] * 125
    return words


@pytest.mark.parametrize("cell_letters", [spellings.CELL_LETTERS, 40])
@pytest.mark.parametrize("min_length", [6, 2])
def test_groups_equal_plain_comparison(spark, monkeypatch, cell_letters, min_length):
    monkeypatch.setattr(spellings, "CELL_LETTERS", cell_letters)
    monkeypatch.setattr(spellings, "BLOCK_WORDS", 100)
    words = made_up_words()
    rows = spark.createDataFrame([(w, 1) for w in [*words, None, None, ""]], "word string, n long")
    got = spellings.group_spellings(rows, min_length=min_length).collect()
    assert {r["word"]: tuple(r)[1:] for r in got} == plain_groups(Counter(words), min_length, 5, 5)
    assert len(got) == len({r["word"] for r in got})


def test_words_of_texts(spark):
    texts = ["Ünter DON'T ×÷ 日本x a1b", None, "", "ß\nÉté ſtraße"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert Counter(r["word"] for r in spellings.letter_words(rows).collect()) == want


def test_no_words(spark):
    none = spark.createDataFrame([], "word string")
    assert spellings.group_spellings(none).count() == 0
    with pytest.raises(ValueError):
        spellings.group_spellings(none, ratio=1)
