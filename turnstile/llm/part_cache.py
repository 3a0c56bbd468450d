"""Encoding texts part by part, so that a part seen before costs a look-up."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np


class PartCache:
    """Texts to token ids by way of a bounded table of parts.

    ``split`` cuts a text into parts whose ids, put together, are the text's;
    ``encode`` gives the ids of many new parts at once. The table starts anew
    before it would outgrow ``most`` parts.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], Iterable[Iterable[int]]],
                 most: int = 200_000):
        self.split, self.encode, self.most = split, encode, most
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        """Ids of a text as unsigned 32-bit integers."""
        parts = self.split(text)
        missing = set(parts).difference(self.known)
        if missing:
            if len(self.known) > self.most:
                missing = set(parts)
                self.known, self.older = {}, self.known
            new = [p for p in missing if p not in self.older]
            self.known.update((p, self.older[p]) for p in missing.difference(new))
            self.known.update(zip(new, (array("I", ids).tobytes() for ids in self.encode(new))))
        return np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.uint32)
