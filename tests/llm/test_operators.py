"""The text operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import (arrays, common, exact_copies, fingerprints, languages, main_text, mixing,
                           near_copies, packing, repeated_passages, surrogates, tokens, wavelet)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, row long"

#: A double can't hold it; it shares its batches with rows that have no id.
LARGE_ID = (1 << 60) + 1


def words(rng: random.Random, n: int, stem: str = "w", kinds: int = 100_000) -> list[str]:
    return [f"{stem}{rng.randrange(kinds)}" for _ in range(n)]


def sample_rows() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, repeats and odd values."""
    rng = random.Random(7)
    passage = words(rng, 70, "p")
    rows = []
    for k in range(60):
        text = words(rng, rng.randrange(1, 200))
        if k % 5 == 0:
            text[len(text) // 2:len(text) // 2] = passage
        rows.append(" ".join(text))
    base = words(rng, 300, "n")
    for _ in range(90):  # more near copies than are compared pair by pair
        edited = list(base)
        edited[rng.randrange(300)] = f"e{rng.random()}"
        rows.append(" ".join(edited))
    rows += [rows[0], rows[0].replace(" ", " \n\t"), rows[5], None, None, "", " ", "one", "One!",
             " ".join(words(rng, 30_000)), "æøå 日本語 don't <|endoftext|> É É J̌",
             f"x\0y {' '.join(passage)} last \0", "💬 🎉🎉", "DİĞER İ. İ, क़."]
    table = [(k, text, "en", f"s{k % 4}" if k % 7 else None, None, "x", 1)
             for k, text in enumerate(rows)]
    return [*table, table[3], table[3], (LARGE_ID, "one large number", None, None, None, None, None), (None, rows[7], None, None, None, None, None),
            (None, "only here", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(sample_rows(), SCHEMA).repartition(4, "doc_id").write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def test_word_windows_are_equal_only_for_equal_words():
    texts = [b"a b c a b c", b"", b" b  c a", b"c"]
    hashed, bounds = arrays.hash_words(texts, arrays.PLAIN)
    assert np.diff(bounds).tolist() == [6, 0, 3, 1]
    runs = arrays.hash_windows(hashed, 3)
    assert runs[0] == runs[3] and runs[1] == runs[6] and len(set(runs[:3].tolist())) == 3


def test_cached_encoding_equals_the_tokenizer():
    encoder = tokens.word_encoder(tokens.vocabulary_path())
    for text in [r[1] for r in sample_rows()] + ["it's 12.5,, ŒUVRE Σας İx \x1c z\x85 x² ½ ..", "a<|b"]:
        want = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == want


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda c: F.length(c).cast("string")])
def test_copies_by_digest_and_by_colliding_digest(docs, digest):
    got = exact_copies.copy_groups(docs, digest=digest).collect()
    texts: dict[str, list] = {}
    for doc_id, text, *_ in sample_rows():
        key = " ".join((text or "").replace("\n", " ").replace("\t", " ").split(" ")) if text else ""
        while "  " in key:
            key = key.replace("  ", " ")
        texts.setdefault(key, []).append(doc_id)
    want = Counter((i, min((x for x in ids if x is not None), default=None), len(ids))
                   for ids in texts.values() for i in ids)
    assert Counter((r["id"], r["keep_id"], r["group_size"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(texts)
    assert exact_copies.drop_copies(docs).count() == len(texts)


def test_targets_and_words_taken(docs):
    got = mixing.sample_copies(docs).collect()
    assert len(got) == len(sample_rows())
    by_source: dict = {}
    for r in got:
        size, target, taken = by_source.get(r["source_size"], (0, r["target"], 0))
        assert target == r["target"] and 0 <= r["copies"] <= mixing.MOST_REPEATS
        by_source[r["source_size"]] = size + r["size"], target, taken + r["size"] * r["copies"]
    assert all(key == size for key, (size, _, _) in by_source.items())
    total = sum(size for size, _, _ in by_source.values())
    assert sum(target for _, target, _ in by_source.values()) == pytest.approx(total)
    assert mixing.mix_sources(docs).count() == sum(r["copies"] for r in got)
    again = mixing.sample_copies(docs).collect()
    assert Counter((r["id"], r["copies"]) for r in got) == Counter((r["id"], r["copies"]) for r in again)


def test_excess_is_shared_again_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 0)],
                                  "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # a takes three times its size, then b, and c the rest; the source without words nothing.
    assert got == pytest.approx({"a": 30, "b": 300, "c": 780, None: 0})


def test_pieces_fill_sequences_without_gaps(docs):
    rows = packing.pack_documents(docs, 256).collect()
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 256
    least = -(-sum(r["length"] for r in rows) // 256)
    assert len(places) <= least * 1.02 + 1
    encoder = tokens.word_encoder(tokens.vocabulary_path())
    want = Counter()
    for doc_id, text, *_ in sample_rows():
        ids = np.append(encoder.encode(text), 1).astype("<u4")
        for k in range(0, len(ids), 256):
            want[doc_id, k // 256, k, len(ids[k:k + 256]), zlib.crc32(ids[k:k + 256])] += 1
    assert Counter(tuple(r)[:5] for r in rows) == want


def test_wavelet_matrix_answers_like_the_ids():
    rng = np.random.default_rng(1)
    for size in (1, 511, 512, 513, 2000):
        ids = rng.integers(0, 9, size).astype(np.uint16)
        matrix = wavelet.WaveletMatrix.build(ids)
        assert (matrix.decode() == ids).all()
        assert [matrix.access(k) for k in range(0, size, 37)] == ids[::37].tolist()
        for value in range(11):
            found = np.flatnonzero(ids == value).tolist()
            assert matrix.count(value, size // 3, size) == sum(k >= size // 3 for k in found)
            assert [matrix.locate(value, k) for k in range(0, len(found), 9)] == found[::9]
            with pytest.raises(IndexError):
                matrix.locate(value, len(found))


def test_shards_give_every_document_back(spark, docs, tmp_path):
    wavelet.write_shards(docs, str(tmp_path / "shards"), shard_tokens=1000)
    rows = sorted(wavelet.read_documents(spark, str(tmp_path / "shards")).collect(),
                  key=lambda r: r["start"])
    encoder = tokens.word_encoder(tokens.vocabulary_path())
    want = Counter()
    for doc_id, text, *_ in sample_rows():
        ids = np.append(encoder.encode(text), 1).astype("<u4")
        want[doc_id, len(ids), zlib.crc32(ids)] += 1
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in rows) == want
    ends = 0
    for r in rows:
        assert r["start"] == ends
        ends += r["n_tokens"]
    known = [r["doc_id"] for r in rows if r["doc_id"] is not None]
    assert known == sorted(known)


def test_languages_on_held_out_texts(spark, sf_small, empty):
    base = common.read_table(spark, sf_small, "documents")
    fold = languages.held_out(F.col("doc_id"))
    models = languages.fit_languages(base.where(~fold).select("text", "lang"))
    got = languages.identify(base.where(fold), models).select("lang", "lang_pred", "rejected").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) >= 0.95 * len(got)
    assert not any(r["rejected"] for r in got)
    odd = models.predict([None, "", "12 !?", "a", "Это совсем другой язык " * 20])
    assert odd["lang_pred"].tolist()[:3] == ["und"] * 3 and odd["rejected"].tolist()[4]
    assert models.predict(["💬 🎉🎉", "\U000F0000"])["lang_pred"].tolist() == ["und"] * 2
    assert languages.fit_languages(empty.select("text", "lang")) is None
    assert languages.keep_identified(empty).count() == 0


@pytest.mark.parametrize("unknown", ["en", "de", "es", "fr"])
def test_texts_in_a_language_not_learned_are_rejected(spark, sf_small, unknown):
    rows = common.read_table(spark, sf_small, "documents").where("length(text) > 200").select("text", "lang")
    models = languages.fit_languages(rows.where(F.col("lang") != unknown))
    texts = [r["text"] for r in rows.where(F.col("lang") == unknown).collect()]
    assert models.predict(texts)["rejected"].mean() >= 0.9


def test_copies_of_a_text_do_not_crowd_out_others(spark, sf_small):
    rows = common.read_table(spark, sf_small, "documents").select("text", "lang").distinct()
    first = rows.where("lang = 'en' and length(text) > 200").orderBy(F.xxhash64(F.lit(0), "text")).limit(1)
    copies = first.crossJoin(spark.range(500)).select("text", "lang")
    want, got = languages.fit_languages(rows), languages.fit_languages(rows.union(copies))
    assert np.array_equal(want.hashes[-1], got.hashes[-1])


def folded_grams(text: str | None) -> frozenset:
    kept = "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text or "").lower().split()
    return frozenset(tuple(kept[k:k + 5]) for k in range(max(1, len(kept) - 4))) if kept else frozenset()


def test_similar_texts_share_a_class(docs):
    got = near_copies.near_copy_classes(docs).select("id", "class_row", "n_links").collect()
    rows = sorted((r for r in got if r["id"] is not None), key=lambda r: r["id"])
    classes = {r["id"]: r["class_row"] for r in rows}
    grams = {r[0]: folded_grams(r[1]) for r in sample_rows() if r[0] is not None}
    for a in grams:
        for b in grams:
            union = len(grams[a] | grams[b])
            if a < b and union and len(grams[a] & grams[b]) >= 0.8 * union:
                assert classes[a] == classes[b], (a, b)
    assert len({classes[k] for k in range(60)}) == 60  # a shared passage is no near copy
    assert near_copies.drop_near_copies(docs).count() == len({r["class_row"] for r in got})


@pytest.mark.parametrize("block", [near_copies.BLOCK_TEXTS, 150])
def test_one_original_is_linked_to_all_its_edits(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
    rng = random.Random(3)
    original = words(rng, 504, "o")
    texts = []
    for _ in range(1000):  # made-up edits: ten words, each in 5 of the 500 5-grams
        edited = list(original)
        for at in rng.sample(range(5, 495, 5), 10):
            edited[at] = f"e{rng.random()}"
        texts.append(" ".join(edited))
    texts.insert(500, " ".join(original))
    path = str(tmp_path / "edits")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(path)
    got = near_copies.near_copy_classes(spark.read.parquet(path)).collect()
    grams = [folded_grams(t) for t in texts]
    links = {r["id"]: r["n_links"] for r in got}
    assert len({r["class_row"] for r in got}) <= 3  # a pair is missed once in a thousand times
    assert links[500] >= 997
    for k in range(0, 1000, 100):
        want = sum(len(grams[k] & g) >= 0.8 * len(grams[k] | g) for g in grams) - 1
        assert want - 1 <= links[k] <= want


def test_repeated_windows_go_from_later_documents(docs):
    got = repeated_passages.remove_repeats(docs.select("doc_id", "text")).collect()
    last = 1 << 62
    rows = [(last if r[0] is None else r[0], (r[1] or "").encode().split()) for r in sample_rows()]
    first: dict = {}
    for doc_id, held in rows:
        for k in range(len(held) - 49):
            key = tuple(held[k:k + 50])
            first[key] = min(doc_id, first.get(key, last))
    want = Counter()
    for doc_id, held in rows:
        gone = [False] * len(held)
        for k in range(len(held) - 49):
            if first[tuple(held[k:k + 50])] < doc_id:
                gone[k:k + 50] = [True] * 50
        left = b" ".join(w for w, g in zip(held, gone) if not g).decode()
        want[None if doc_id == last else doc_id, len(held), sum(gone), left] += 1
    assert Counter(map(tuple, got)) == want


def test_fingerprints_of_edited_texts(docs):
    lexicon = fingerprints.build_lexicon(docs.select("text"))
    got = fingerprints.edited_fingerprints(docs.where("doc_id is not null"), lexicon).collect()
    rows = sorted((r[:2] for r in sample_rows() if r[0] is not None), key=lambda r: -r[0])
    texts = [r[1] or "" for r in rows]
    want = Counter()
    for k, (doc_id, _) in enumerate(rows):
        text, after = texts[k], texts[(k + 1) % len(texts)]
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        want[doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter(tuple(r)[:3] for r in got) == want
    prints = {r["doc_id"]: r["fingerprint"] for r in got}
    assert prints[0] == prints[150] == prints[151] and prints[0] != prints[1]
    assert all(0 <= r[c] <= 1 for r in got for c in ("near_edited", "near_next"))


# The page, the names and the numbers below are made up for the tests.
PAGE = """<!doctype html><title>No</title><body><header><h1>Site</h1></header><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>A  title &amp; more</h1><p><b>Short.<br>Line
<p>Than.</p><script>var t="</p>";</script><p>The text of the page is here for all who like it.</p></article>
<section id="comments"><p>I am the first to say that this is a very good text, and so it is.</p></section>
<form>Name</form><footer>&copy; 2024</footer>"""


def test_main_text_of_a_page():
    assert main_text.main_text(PAGE) == ("A title & more\n\nShort. Line\n\nThan.\n\n"
                                         "The text of the page is here for all who like it.")
    assert main_text.main_text(None) == main_text.main_text("<p") == main_text.main_text("") == ""


# Made-up pages without an article element.
@pytest.mark.parametrize("text", [
    "Il testo della pagina racconta che cosa succede quando nessuno guarda, e poi ricomincia da capo. " * 3,
    "Текст страницы говорит о том, что никто не смотрит, и потом начинается сначала. " * 3,
    "このページの文章はだれも見ていないときに何が起きるかを語り、そしてまた最初から始まります。" * 5])
def test_pages_in_languages_without_known_stop_words(text):
    page = f"<nav><a href=/>Menu</a></nav><div><p title=it's>{text}</p></div><footer>2024</footer>"
    assert main_text.main_text(f"<body>{page}</body>") == text.strip()


def test_code_inside_a_post_stays():
    prose = "The code of the page is here for all who like it, and it is as long as it has to be."
    code = "for(k=0;k<n;k++){sum+=values[k]*weights[k];} " * 8
    page = f"<div><p>{prose}</p><pre>{code.replace('<', '&lt;')}</pre><p class = 'a>b' id=x\">{prose}</p></div>"
    assert main_text.main_text(f"<body>{page}</body>") == f"{prose}\n\n{code.strip()}\n\n{prose}"


@pytest.mark.parametrize("wrapper", ['<form id="f">{}</form>', '<div class="layout has-sidebar">{}</div>',
                                     '<div class="no-comments">{}</div>', '<div class="widget">{}</div>',
                                     '<svg viewBox="0 0 1 1"/>{}<svg><path d="M0"/></svg>'])
@pytest.mark.parametrize("inner", ["<article>{}</article>", "<div>{}</div>"])
def test_wrapped_pages_keep_their_text(wrapper, inner):
    text = "The text of the page is here for all who like it, and it is as long as it has to be."
    page = wrapper.format("<nav>Home</nav>" + inner.format(f"<p>{text}</p>"))
    assert main_text.main_text(f"<body>{page}</body>") == text


# Made-up numbers in the forms of several countries.
@pytest.mark.parametrize("number", [
    "+14155550123", "4155550123", "+49 30 1234567", "030 1234567", "06 12 34 56 78", "+33 6 12 34 56 78",
    "06.12.34.56.78", "+49 (0)30 1234567", "(030) 1234567", "030/1234567", "612 34 56 78", "612345678",
    "(415) 555-0123", "+1 (555) 123-4567", "555-0123"])
def test_phone_numbers_of_several_countries(number):
    new, found = surrogates.replace_entities(f"Call {number}, or write.", b"key")
    assert [f["kind"] for f in found] == ["phone"] and number not in new
    assert [c for c in new if not c.isdigit()] == [c for c in f"Call {number}, or write." if not c.isdigit()]


def test_dates_and_amounts_are_no_phone_numbers():
    text = "On 2024-01-15, 01.02.2024 and 05/12/2023 10:30 it was 0.12345678 or 1234567."
    assert surrogates.replace_entities(text, b"key") == (text, [])


def test_surrogates_keep_form_and_stay_distinct(spark):
    text = ("Mail Ana.Ruiz@mail.example.com or ana.ruiz@mail.example.com, call +1 (743) 555-0124, "
            "Mrs. Maria Lopez; 10.20.30.40, 4785 3805 9239 1139 = 4785380592391139")
    new, found = surrogates.replace_entities(text, b"key")
    assert len(found) == 7 and len({f["surrogate"] for f in found}) == 6
    for old in ("Ana", "743", "Maria", "10.20.30.40", "4785"):
        assert old not in new
    assert new.startswith("Mail ") and "Mrs. " in new
    assert surrogates.replace_entities(text, b"key")[0] == new != surrogates.replace_entities(text, b"k")[0]
    every = {tuple(surrogates.permute([a, b, c], [5, 3, 4], b"k"))
             for a in range(5) for b in range(3) for c in range(4)}
    assert len(every) == 60
    rows = spark.createDataFrame([(LARGE_ID, text), (2, None), (None, ""), (3, "plain words")],
                                 "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(rows, b"key").collect()}
    assert got == {LARGE_ID: new, 2: None, None: "", 3: "plain words"}


@pytest.mark.parametrize("operator", [
    exact_copies.drop_copies, mixing.mix_sources, packing.pack_documents, near_copies.drop_near_copies,
    repeated_passages.remove_repeats, lambda d: fingerprints.edited_fingerprints(d, [])])
def test_empty_tables(empty, operator):
    assert operator(empty).count() == 0
