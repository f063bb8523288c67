"""Names and other personal data in texts made up for the tests."""

from __future__ import annotations

from itertools import product

import pytest

from orderlake.llm import surrogates


def replaced(text, key=b"key"):
    return surrogates.replace_entities(text, key)[0]


def test_names_without_titles():
    new = replaced("Yesterday Maria Lopez said so to John Smith.")
    words = new.split()
    assert words[0] == "Yesterday" and words[3:6] == ["said", "so", "to"]
    maria, lopez, john, smith = words[1], words[2], words[6], words[7].rstrip(".")
    assert maria.lower() in surrogates.GIVEN_NAMES[0] and john.lower() in surrogates.GIVEN_NAMES[1]
    assert not {maria, lopez, john, smith} & {"Maria", "Lopez", "John", "Smith"}


def test_one_person_stays_one_person():
    new = replaced("Mrs. Maria Lopez came. Mrs. Lopez left, and Maria called. Later, Lopez wrote to Ana Lopez.")
    words = new.replace(".", "").replace(",", "").split()
    assert words[1] == words[8] and words[2] == words[5] == words[11] == words[-1]
    assert replaced("Herr Lopez") == f"Herr {words[2]}"


def test_common_words_are_no_names():
    text = "The Apache License and General Public notes. Paris Saint Denis. New York City"
    assert replaced(text) == text
    # This Mr. Will shares his name with a word of the text.
    assert replaced("Mr. Will said: Will you come? I will.").endswith("said: Will you come? I will.")


def test_particles_hyphens_and_other_scripts():
    new = replaced("Juan de la Cruz, Jean-Pierre Dupont, господин Иванов, Анна Петрова, Mr. שלום")
    for old in ("Juan", "Cruz", "Jean", "Pierre", "Dupont", "Иванов", "Анна", "Петрова", "שלום"):
        assert old not in new
    assert " de la " in new and new.count("-") == 1
    assert "Garcia" not in replaced("Maria Lopez Garcia said") and "Smith" not in replaced("John F. Smith said")


@pytest.mark.parametrize("key", [b"a", b"b", b"c"])
def test_every_short_name_gets_one_of_its_own(key):
    names = ["".join(n).capitalize() for n in product("bcdfghjklmnpqrstvwxyz", "aeiou", "nr")]
    new = {surrogates.surrogate("name", n, key) for n in names}
    assert new == set(names)
    assert all(surrogates.surrogate("name", n, key) != n for n in [*names, "A", "B", "Li", "Ñu"])


def test_phone_numbers_with_and_without_a_leading_zero_stay_apart():
    numbers = [f"{a}{b:02d}-0000" for a in range(10) for b in range(100)]
    new = [surrogates.surrogate("phone", n, b"key") for n in numbers]
    assert len(set(new)) == len(numbers) and not any(a == b for a, b in zip(new, numbers))


def test_table_with_odd_rows(spark):
    long_text = "words " * 200_000 + "Maria Lopez"
    rows = spark.createDataFrame([(1, "Maria Lopez", "x"), (1, "Maria Lopez", "x"), (None, None, None), (2, "", "y"),
                                  (3, long_text, "z")], "doc_id long, text string, n_entities string")
    got = [tuple(r) for r in surrogates.replace_personal_data(rows, b"key").collect()]
    name = replaced("Maria Lopez")
    assert sorted(got, key=str) == sorted([(1, name, 1), (1, name, 1), (None, None, 0), (2, "", 0),
                                           (3, "words " * 200_000 + name, 1)], key=str)
    assert surrogates.replace_personal_data(rows.limit(0), b"key").isEmpty()
