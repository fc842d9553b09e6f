"""Token ids of whole texts by a tokenizer file, with every distinct word encoded once per worker."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

from veritable.llm.words import LOWER_WORDS, SEPARATORS, SPACED_WORDS, UNUSUAL, WordTable

#: The letters that stand for bytes in a vocabulary: printable ones for themselves, the others from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 0x100 + at for at, byte in enumerate(sorted(set(range(0x100)) - PRINTABLE))}
SPACE = chr(BYTE_LETTERS[0x20])


class TokenIds:
    """Gives a text's ids as little-endian unsigned 32-bit integers, as ``tokenizers`` encodes it.

    ``lower_case`` says which words the file defines: lower-cased ones without white space, or
    words that keep the space before them.
    """

    def __init__(self, path: str, lower_case: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lower_case = lower_case
        self.words = WordTable(self.word)
        self.chunks = WordTable(self.lower_chunk if lower_case else self.spaced_chunk)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word(self, word: str) -> bytes:
        if self.lower_case and not word.isascii() or word.isspace():
            return self.whole(word)
        return self.letters(word if self.lower_case else word.encode().decode("latin-1").translate(BYTE_LETTERS))

    def letters(self, letters: str) -> bytes:
        """The ids of one word, given in the letters of the vocabulary."""
        return array("I", [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()

    def lower_chunk(self, chunk: str) -> bytes:
        if UNUSUAL.search(chunk):
            return self.whole(chunk)
        return b"".join(map(self.words.__getitem__, LOWER_WORDS.findall(chunk.lower())))

    def spaced_chunk(self, chunk: str) -> bytes:
        # Most new chunks are a plain word, alone or before one other sign; these need no cutting, and no place among the words.
        if chunk.isascii():
            if chunk.isalpha():
                return self.letters(SPACE + chunk)
            if chunk[:-1].isalpha():
                return self.chunks[chunk[:-1]] + self.words[chunk[-1]]
        return b"".join(map(self.words.__getitem__, SPACED_WORDS.findall(" " + chunk)))

    def encode(self, text: str) -> bytes:
        if self.lower_case:
            return self.whole(text) if SEPARATORS.search(text) else b"".join(map(self.chunks.__getitem__, text.split()))
        if UNUSUAL.search(text):
            return self.whole(text)
        if any(spaces in text for spaces in ("  ", "\n ", "\t ", "\r ")):
            return b"".join(map(self.words.__getitem__, SPACED_WORDS.findall(text)))
        first, *rest = text.split(" ")
        return b"".join([*map(self.words.__getitem__, SPACED_WORDS.findall(first)), *map(self.chunks.__getitem__, rest)])


@lru_cache(maxsize=2)
def token_ids(path: str, lower_case: bool) -> TokenIds:
    return TokenIds(path, lower_case)
