"""Split texts into words with a regex, using the same Unicode character classes as tiktoken.

Each Unicode version adds letters and digits, and the ``regex`` module adopts them sooner than
tiktoken does. Without a correction, the two would split a text containing such a character
differently, and a model would see different token ids in training and serving.
"""

import sys
from functools import cache

import regex
import tiktoken

# Unicode guarantees that this code point will never be assigned.
_NONCHARACTER = "\ufdd0"


class WordSplitter:
    """Regex word splitter. It is built once and sent to the tasks, so all split consistently."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._newer = frozenset(newer_characters())

    def split(self, text: str) -> list[str]:
        """Return the pattern's matches in a text, treating ``newer_characters`` as unassigned."""
        if text.isascii() or self._newer.isdisjoint(text):
            return self._pattern.findall(text)
        masked = "".join(
            _NONCHARACTER if char in self._newer else char for char in text
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


@cache
def newer_characters() -> str:
    """Return the characters assigned in the Unicode tables of ``regex`` but not of tiktoken."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned = regex.sub(r"[\p{Cn}\p{Cs}\p{Co}]+", "", all_chars)
    # tiktoken doesn't expose its tables, but it skips whatever its pattern doesn't match.
    unassigned_encoding = tiktoken.Encoding(
        "unassigned",
        pat_str=r"\p{Cn}",
        mergeable_ranks={bytes([byte]): byte for byte in range(256)},
        special_tokens={},
    )
    return unassigned_encoding.decode(unassigned_encoding.encode_ordinary(assigned))
