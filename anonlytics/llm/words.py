"""Words of UTF-8 texts, read in blocks so that a very long text is never split whole."""

from __future__ import annotations

import re
from collections.abc import Iterator

# A word is a run of characters other than the space and the control characters TAB to CR.
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
BLOCK_BYTES = 1 << 20


def word_blocks(text: bytes, carry: int = 0) -> Iterator[list[bytes]]:
    """Lists of the text's words in order; each list starts with the last ``carry`` words before it."""
    kept: list[bytes] = []
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + BLOCK_BYTES)
        end = space.start() if space else len(text)
        words = kept + text[at:end].split()
        yield words
        kept = words[-carry:] if carry else []
        at = end
