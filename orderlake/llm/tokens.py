"""Token ids of whole texts, encoded word by word with a cache."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Vocabulary file used when the caller names none, in the folder TOKENIZER_DIR.
VOCABULARY = "word_bpe_49k.json"
#: Id that closes every document.
END_ID = 1
#: Words a worker remembers; later new words are encoded each time they occur.
CACHED_WORDS = 800_000
#: Byte-level vocabularies write each byte as one character: printable Latin-1 as itself,
#: the other bytes, in order, as the characters from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def vocabulary_path(path: str | None = None) -> str:
    """The given tokenizer file, or the default one; workers read it at the same path."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def is_plain(data: bytes) -> bool:
    """Whether a text (as UTF-8) may be folded and split into words before it is encoded."""
    return not (b"<|" in data or b"\xcc" in data or b"\xcd" in data)


class WordEncoder(dict):
    """Maps a word's UTF-8 bytes to its token ids (little-endian, 16 or 32 bits each).

    The vocabulary drops white space, ignores case and never merges across white space,
    so a text's ids are those of its words in turn. Upper-case ASCII is folded first, so
    that fewer words have to be encoded. Texts where folding or splitting could matter
    (special tokens, combining marks) are encoded whole.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self.dtype).tobytes()

    def letters(self, word: str) -> bytes:
        """Ids of one run of composed Latin letters, which the splitter leaves whole."""
        spelled = word.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return np.array([t.id for t in self.model.tokenize(spelled)], self.dtype).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha() and max(text) < "\u0250" and "\u0130" not in text:
            ids = self.letters(text)
        elif text[-1] in ",." and text[:-1].isalpha() and max(text) < "\u0250" and "\u0130" not in text:
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.whole(text)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text, without the end id."""
        data = (text or "").encode("utf-8", "replace").lower()
        if is_plain(data):
            return np.frombuffer(b"".join(map(self.__getitem__, data.split())), self.dtype)
        return np.frombuffer(self.whole(text), self.dtype)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process, kept between tasks."""
    return WordEncoder(path)
