"""Cutting text where byte-level tokenizers always cut it.

Such tokenizers first split a text by a pattern whose matches never run from a
visible character into white space. A text is therefore a chain of segments
(white space, then the visible characters after it) that can be encoded one by
one, in any order, with the same ids as the whole text. White space is the
Unicode ``White_Space`` property, which Python's ``\\s`` does not match exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SEGMENT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


class Memo:
    """Results by segment for one task, holding ``entries`` of them between calls."""

    def __init__(self, compute, entries: int = 500_000):
        self.compute, self.entries, self.held = compute, entries, {}

    def look_up(self, texts: list[str]) -> list[list]:
        """The results of every segment of every text, in order."""
        cut = [SEGMENT.findall(text) for text in texts]
        unknown = list(set().union(*cut) - self.held.keys())
        if len(self.held) + len(unknown) > self.entries:
            unknown, self.held = list(set().union(*cut)), {}
        self.held.update(zip(unknown, self.compute(unknown), strict=True))
        found = [list(map(self.held.__getitem__, segments)) for segments in cut]
        if len(self.held) > self.entries:
            self.held = {}
        return found

    def each(self, batches: Iterable) -> Iterator:
        """The batches of a task. Nothing is held after the last, as worker processes live on for other work."""
        try:
            yield from batches
        finally:
            self.held = {}


def stretches(texts: Iterable, chars: int) -> Iterator[list[str | None]]:
    """The texts (null where they are not text) in lists of about ``chars`` characters, so that results never pile up."""
    held, size = [], 0
    for text in texts:
        held.append(text if isinstance(text, str) else None)
        size += len(text) if isinstance(text, str) else 0
        if size > chars:
            yield held
            held, size = [], 0
    if held:
        yield held
