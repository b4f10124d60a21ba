"""Byte-pair encoding through a table of distinct words.

A tokenizer treats the stretches between white space on their own, so a text's ids are its
words' ids in order.  Words repeat far more often than they are new: each distinct word is
encoded once, and a text is encoded by looking its words up by position.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

# White space that is not ASCII, and the separators that libraries class differently.  Texts
# with any of these are encoded whole.
ODD_SPACE = re.compile("[\x1c-\x1f\x85\xa0 ᠎ -     　]")
# A word with the one space before it, or a run of white space up to that space.
SPACED_WORDS = re.compile(r" ?[^ \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")

# Words in Latin letters, ASCII and common punctuation divide into units the same way in every
# library, whatever its Unicode version; the tokenizer itself divides all others.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
LATIN_WORD = re.compile(f"[\x00-\x7f{LETTERS}¡«»¿‐-‧]+")
UNITS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^\\s{LETTERS}0-9]+")
SPACED_UNITS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[0-9]+"
                          f"| ?[^\\s{LETTERS}0-9]+|\\s+(?!\\S)|\\s+")


@lru_cache(maxsize=1)
def byte_characters() -> dict[int, int]:
    """The printable character by which byte-level vocabularies spell each byte; bytes without
    one of their own are spelled from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in sorted(printable)} | {b: 256 + i for i, b in enumerate(others)}


# Distinct words in the young half of a table; with its ids an entry takes about 200 bytes.
# When the young half is full it becomes the old half, whose words move back on their next use.
# Words met again soon stay, and memory is bounded whatever the corpus.
MAX_YOUNG_WORDS = 500_000


class WordTable(dict):
    """Maps each word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.old: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        spec = json.loads(tokenizer_json)
        # Vocabularies without a normalizer spell white space; the others drop it, and upper case.
        self.keeps_space = spec.get("normalizer") is None
        self.added = [t["content"] for t in spec.get("added_tokens", [])]

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_word(self, word: str) -> bytes:
        if not LATIN_WORD.fullmatch(word):
            return self.encode_whole(word)
        units = SPACED_UNITS.findall(word) if self.keeps_space else UNITS.findall(word.lower())
        if units != [word]:
            return b"".join([self[unit] for unit in units])
        spelled = word.encode().decode("latin-1").translate(byte_characters())
        return b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(spelled)])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_YOUNG_WORDS:
            self.old = self.copy()
            self.clear()
        ids = self.old.get(word)
        if ids is None:
            ids = self.encode_word(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of the whole ``text``, exactly as the tokenizer gives them."""
        if ODD_SPACE.search(text) or any(a in text for a in self.added):
            return self.encode_whole(text)
        words = SPACED_WORDS.findall(text) if self.keeps_space else text.split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def word_table(tokenizer_json: str) -> WordTable:
    """This Python worker's table for a tokenizer; it outlives single tasks."""
    return WordTable(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text, read where the job is planned and sent along with the tasks,
    so that executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
