"""Cutting text into the words that tokenizer files define, and remembering each word's ids.

A text is cut at white space into chunks, and a chunk into words. Both repeat, so a worker encodes
each distinct chunk and word once and looks up the rest. Cutting uses Python's regular expressions
where a chunk holds only characters on which they agree with the tokenizer's rules: ASCII, Latin
letters and common punctuation. Other chunks are left to the tokenizer's own rules.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: Characters outside these ranges, and special tokens, need the tokenizer's own rules.
UNUSUAL = re.compile("[^\t\n\r\x20-\x7e\xa1-\xac\xae-\xb1\xb4-\xb8\xba\xbb\xbf-įı-ž‐-‧€]|<\\|")
#: Lower-cased words without white space: letters, single digits, or runs of other signs.
LOWER_WORDS = re.compile(r"[^\W\d_]+|'(?:[stmd]|re|ve|ll)|\d|(?:[^\s\w]|_)+")
#: Words that keep the space before them; white space of its own forms words too.
SPACED_WORDS = re.compile(r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Python takes these control characters for white space; tokenizer files do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Distinct entries a table remembers before it starts afresh (about 200 bytes each).
REMEMBERED = 400_000


class WordTable(dict):
    """Maps a word to its ids as bytes; unknown words are encoded when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids
