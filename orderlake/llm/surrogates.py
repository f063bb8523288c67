"""Replace personal data by made-up data of the same kind.

Every detected entity is replaced by another string of its format: digits stay digits, vowels
vowels, and letters stay in their script. A key orders all strings of a format in a ring, and
each gives way to the next. So equal entities get equal surrogates in every document, different
ones different surrogates, and none stays as it was. Each surrogate is checked for collisions:
one that another format might give as well is passed over, and the next of the ring is taken.

Names are replaced word by word, so "Mrs. Maria Lopez" and "Lopez" keep a surname in common.
Common given names are replaced by given names of the same gender and script; other words of a
name keep their last letter, which often tells the gender, and so do titles.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import gcd, prod

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.common import map_frames, read_table, whole_id, with_null_ids

#: Session setting that holds the secret key.
KEY_SETTING = "spark.orderlake.surrogateKey"

#: Titles before names, in English, German, French, Spanish and Russian.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme",
          "Mlle", "Señor", "Señora", "Señorita", "Sr", "Sra", "Don", "Doña", "господин", "госпожа")
#: Words that come before a person's name, like titles.
GREETINGS = ("Dear", "Liebe", "Lieber", "Cher", "Chère", "Estimado", "Estimada", "my name is", "ich heiße",
             "je m'appelle", "me llamo", "меня зовут")
#: Common given names by gender and script. Words with another everyday meaning are left out.
GIVEN_NAMES = (
    ("alice amanda amelie andrea angela anja anna anne barbara beatriz birgit brigitte camille carmen carolina "
     "catherine céline chloé christina claudia cristina deborah diana elena elisabeth elizabeth emily emma eva "
     "françoise gabriela hannah heike helen ingrid isabel isabelle jennifer jessica julia julie karen katharina "
     "laura lucía léa manon margaret maria marie marta martina mary mónica nathalie nicole olivia patricia petra "
     "pilar rachel rebecca sabine sandra sarah sofia sophie stephanie susan sylvie teresa ursula valérie").split(),
    ("alejandro alexander andrew antoine anthony antonio benjamin bernd brian carlos charles christian christopher "
     "daniel david diego dieter edward eric fernando françois george gérard hans henri james jean jeffrey joachim "
     "john jonathan joseph josé juan jürgen kenneth kevin klaus laurent louis luis lukas manuel matthew michael "
     "michel miguel nicholas nicolas olivier pablo patrick paul pedro peter philippe pierre richard robert "
     "stefan steven thomas timothy william wolfgang").split(),
    "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
    "александр алексей андрей дмитрий иван михаил николай сергей".split(),
)
GIVEN = {name: group for group, names in enumerate(GIVEN_NAMES) for name in names}
#: A word with a capital, or of a script without capitals.
NAME = r"[^\W\d_a-zß-öø-ÿа-яё][^\W\d_]*"
#: Dates have as many digits as short phone numbers.
DATE = r"(?:\d{1,2}(?P<day_sign>[./-])\d{1,2}(?P=day_sign)\d{2,4}|\d{4}(?P<year_sign>[./-])\d{1,2}(?P=year_sign)\d{1,2})(?![./-]?\d)"
#: Phone numbers have 7 to 15 digits.
PHONES = (
    r"\+\d(?:[ ./()-]{0,2}\d){6,14}",  # with a country code
    r"\(?0\d(?:[ ./()-]{0,3}\d){5,13}",  # with a leading 0
    r"\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}",
    r"(?=(?:[ .-]?\d){7})\d{2,4}(?:[ .-]\d{2,4}){2,4}",
    r"\d{3}-\d{4}",
    r"[2-9]\d{2}[2-9]\d{6}|[6-9]\d{8}",  # North American and Spanish ones in one piece
)
PATTERNS = {
    "email": r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}",
    "secret": r"""(?i:\b(?:token|secret|password|passwd|pwd|api[_-]?key|access[_-]?key)\b["']?"""
              r"""\s*[:=]\s*["']?)(?P<secret_value>[\w+/=.-]{8,})""",
    "key": r"\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_\w{20,}|sk-[\w-]{20,})",
    "iban": r"\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){3,7}(?:[ ]?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": rf"(?<![\w.+])(?!{DATE})(?:{'|'.join(PHONES)})(?![\w-])",
    "name": rf"\b(?:{'|'.join(TITLES + GREETINGS)})\b\.?[ ](?P<name_value>{NAME}(?:[ '-]{NAME}){{0,2}})",
}
ENTITIES = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: The patterns above can only match in a text that has a digit, an @, a title or the name of a secret.
HINT = re.compile(rf"[0-9@]|\b(?:{'|'.join(TITLES + GREETINGS)})\b|(?i:password|passwd|pwd|secret|token|key)")
#: Small words inside names; they stay as they are.
PARTICLES = frozenset("de del la los las van von der den du da dos di y".split())
#: A word that may be a given name, with the rest of a name after it: a middle name or initial,
#: and a surname, perhaps with particles.
FULL_NAME = re.compile(rf"\b(?P<given>{NAME})(?=(?P<rest>(?:-{NAME})?(?:[ ]{NAME}|[ ][^\W\d_]\.)?[ ]"
                       rf"(?:(?:{'|'.join(sorted(PARTICLES))})[ ]){{0,2}}{NAME}(?:-{NAME})?))")
WORD = re.compile(r"[^\W\d_]+")

#: Letters that may stand for each other.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "àèìòù", "âêîôû", "äëïöü",
             "çñščžćđłń", "åæøœ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
PLACES = {c: (n, k) for n, letters in enumerate(ALPHABETS) for k, c in enumerate(letters)}
HEX = "0123456789abcdef"
#: Han, Hangul, Hebrew, Arabic, Devanagari, Thai, Hiragana and Katakana letters.
RANGES = ((0x4E00, 0x9FA5), (0xAC00, 0xD7A3), (0x5D0, 0x5EA), (0x621, 0x63A), (0x905, 0x939),
          (0xE01, 0xE2E), (0x3041, 0x3096), (0x30A1, 0x30FA))


def permute(values: list[int], sizes: list[int], key: bytes, rounds: int = 6) -> list[int]:
    """The next in a keyed ring of all lists with values[k] < sizes[k].

    An unbalanced Feistel network gives the place in the ring, and its inverse what stands there.
    """
    half = (len(values) + 1) // 2
    spans = prod(sizes[:half]), prod(sizes[half:])
    sides = [0, 0]
    for k, (value, size) in enumerate(zip(values, sizes)):
        sides[k >= half] = sides[k >= half] * size + value

    def turn(n: int, sign: int) -> None:
        seen = f"{n}:{sizes}:{sides[1 - n % 2]}".encode()
        shift = int.from_bytes(blake2b(seen, key=key, digest_size=64).digest())
        sides[n % 2] = (sides[n % 2] + sign * shift) % spans[n % 2]

    for n in range(rounds):
        turn(n, 1)
    count = spans[0] * spans[1]
    step = 1 + int.from_bytes(blake2b(str(sizes).encode(), key=key).digest()) % max(count - 1, 1)
    while gcd(step, count) > 1:  # so that the ring goes through all lists
        step = step % count + 1
    sides[:] = divmod((sides[0] * spans[1] + sides[1] + step) % count, spans[1])
    for n in reversed(range(rounds)):
        turn(n, -1)
    out = []
    for k in reversed(range(len(values))):
        side = int(k >= half)
        sides[side], value = divmod(sides[side], sizes[k])
        out.append(value)
    return out[::-1]


def disguise(text: str, key: bytes, keep: Callable[[int], bool] = lambda k: False) -> str:
    """Permute the characters of a text within their alphabets; case and other signs stay."""
    places, values, sizes = [], [], []
    for k, c in enumerate(text):
        low = c.lower()
        if keep(k) or len(low) != 1:
            continue
        if low in PLACES:
            alphabet, value = PLACES[low]
            size = len(ALPHABETS[alphabet])
        else:
            span = next(((a, b) for a, b in RANGES if a <= ord(c) <= b), None)
            if span is None:
                continue
            value, size = ord(c) - span[0], span[1] - span[0] + 1
        places.append(k)
        values.append(value)
        sizes.append(size)
    if not places:
        return text
    new = list(text)
    frame = "".join("" if k in set(places) else c.lower() for k, c in enumerate(text)).encode()
    for k, value in zip(places, permute(values, sizes, blake2b(frame, key=key).digest())):
        low = text[k].lower()
        if low in PLACES:
            c = ALPHABETS[PLACES[low][0]][value]
            new[k] = c.upper() if text[k] != low else c
        else:
            new[k] = chr(next(a for a, b in RANGES if a <= ord(text[k]) <= b) + value)
    return "".join(new)


def refill(form: str, digits: str) -> str:
    """Put new digits in the places of the old ones."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in form)


def check_digit(digits: str) -> int:
    """The last digit that makes a card number valid (Luhn)."""
    doubled = [int(d) * (2 if k % 2 == 0 else 1) for k, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def next_allowed(value: str, step: Callable[[str], str], allowed: Callable[[str], bool]) -> str:
    """Go along the ring to the next string that no other format gives; ``value`` is allowed itself."""
    new = step(value)
    while not allowed(new):
        new = step(new)
    return new


@lru_cache(maxsize=64)
def _given_ring(group: int, key: bytes) -> dict[str, str]:
    """Each given name of a group with the next one in the order that the key sets."""
    ring = sorted(GIVEN_NAMES[group], key=lambda name: blake2b(name.encode(), key=key).digest())
    return dict(zip(ring, ring[1:] + ring[:1]))


@lru_cache(maxsize=100_000)
def name_word(word: str, key: bytes) -> str:
    """The stand-in for one word of a name, the same wherever the word occurs."""
    low = word.lower()
    if low in GIVEN:
        new = _given_ring(GIVEN[low], key)[low]
        return new.upper() if word.isupper() else new.capitalize()
    last = len(word) - 1
    return next_allowed(word, lambda w: disguise(w, key, lambda k: k == last > 0),
                        lambda w: w.lower() not in GIVEN)


def _phone_prefix(value: str) -> str:
    found = re.match(r"\+\d{1,3}(?=[ ./(-])|\(?0", value)
    return found[0] if found else ""


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The stand-in for one entity."""
    own = blake2b(kind.encode(), key=key, digest_size=32).digest()
    if kind == "name":
        return WORD.sub(lambda m: m[0] if m[0] in PARTICLES else name_word(m[0], own), value)
    if kind == "ip":
        octets = [int(o) for o in value.split(".")]
        return ".".join(map(str, permute(octets, [256] * 4, own)))
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        first = disguise(digits[:-1], own)
        last = (int(digits[-1]) - check_digit(digits[:-1]) + check_digit(first)) % 10
        return refill(value, f"{first}{last}")
    if kind in ("phone", "social"):
        prefix = _phone_prefix(value) if kind == "phone" else ""

        def other_digits(number: str) -> str:
            rest = number[len(prefix):]
            return prefix + refill(rest, disguise(re.sub(r"\D", "", rest), own))
        return next_allowed(value, other_digits, lambda n: kind != "phone" or _phone_prefix(n) == prefix)
    if kind == "email":
        end = value.rindex(".")
        return disguise(value[:end], own) + value[end:]
    if kind == "secret":
        if re.fullmatch(r"[0-9a-f]+", value):
            new = permute([HEX.index(c) for c in value], [16] * len(value), own)
            return "".join(HEX[n] for n in new)
        return next_allowed(value, lambda v: disguise(v, own), lambda v: not re.fullmatch(r"[0-9a-f]+", v))
    if kind == "iban":
        return value[:2] + disguise(value[2:], own)
    return disguise(value, own)


_stand_in = lru_cache(maxsize=100_000)(surrogate)


def _full_names(text: str) -> Iterator[tuple[int, int, str]]:
    """Names that begin with a common given name."""
    for found in FULL_NAME.finditer(text):
        if found["given"].lower() in GIVEN:
            yield found.start(), found.end("rest"), "name"


def _without_overlaps(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The spans in text order; of two that overlap, the one that begins first or is longer."""
    kept, last = [], 0
    for start, end, kind in sorted(spans, key=lambda s: (s[0], -s[1])):
        if start >= last:
            kept.append((start, end, kind))
            last = end
    return kept


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each entity, in text order.

    Once a name is found, its words count as a name in the rest of the text too, unless the
    text also has them in lower case, as it has common words.
    """
    spans = []
    for found in ENTITIES.finditer(text) if HINT.search(text) else ():
        kind = next(k for k in PATTERNS if found[k] is not None)
        spans.append((*found.span(f"{kind}_value" if kind in ("secret", "name") else kind), kind))
    spans = _without_overlaps([*spans, *_full_names(text)])
    words = {w for start, end, kind in spans if kind == "name" for w in WORD.findall(text[start:end])
             if len(w) > 2 and w != w.lower()}
    if not words:
        return spans
    places = [(m.start(), m.end(), m[0]) for m in WORD.finditer(text)]
    words -= {w for w in words if w.lower() in {word for _, _, word in places}}
    taken = iter([*spans, (len(text), len(text), "")])
    start, end, _ = next(taken)
    again = []
    for first, last, word in places:
        while end <= first and end < len(text):
            start, end, _ = next(taken)
        if word in words and last <= start:
            again.append((first, last, "name"))
    return _without_overlaps(spans + again)


def replace_entities(text: str | None, key: bytes) -> tuple[str | None, list[dict]]:
    """The text with surrogates, and the kind and surrogate of each entity found."""
    if not text:
        return text, []
    parts, found, last = [], [], 0
    for start, end, kind in find_entities(text):
        new = _stand_in(kind, text[start:end], key)
        found.append({"kind": kind, "surrogate": new.lower()})
        parts += text[last:start], new
        last = end
    return "".join([*parts, text[last:]]), found


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Per row (doc_id, text): the text with surrogates and the number of entities replaced.

    Null and empty texts stay as they are, repeated rows are all kept, other columns are left
    out. Surrogates depend on the value and the key alone, so one pass over the texts is enough.
    """
    def replace(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = [replace_entities(text, key) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text": [d[0] for d in done],
                                "n_entities": [len(d[1]) for d in done]})

    rows = docs.select(whole_id().alias("doc_id"), "text")
    return with_null_ids(map_frames(rows, replace, "doc_id long, text string, n_entities int"))


def documents_with_surrogates(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their personal data replaced.

    The key is read from the session setting ``spark.orderlake.surrogateKey``; set a secret
    one where the result leaves the house.
    """
    key = spark.conf.get(KEY_SETTING, "orderlake").encode()
    return replace_personal_data(read_table(spark, base_dir, "documents"), key[:64])
