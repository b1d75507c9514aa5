"""Token ids of texts made of recurring pieces, where each distinct piece is encoded once."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from itertools import islice

import numpy as np

# Unicode white space, as tokenizer patterns read \s. Python's own \s adds 0x1C to 0x1F.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class Numbers(dict):
    """Numbers its keys from 0, in the order in which they are first looked up."""

    def __missing__(self, key: Hashable) -> int:
        number = self[key] = len(self)
        return number


class PieceIds:
    """Encodes lists of pieces through a table of the pieces met so far.

    ``encode`` turns new pieces into their ids laid end to end and the number of
    ids of each. The table starts anew when it holds ``most`` pieces, which
    bounds memory and never changes a result.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], most: int = 300_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.number = Numbers()
        self.ids, self.starts, self.sizes = np.zeros(0, "i4"), np.zeros(0, "i8"), np.zeros(0, "i8")

    def __call__(self, pieces: list, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts laid end to end, and the number of ids of each text.

        ``pieces`` holds the pieces of all texts, ``counts`` how many belong to each.
        """
        if len(self.number) > self.most:
            self._clear()
        number, known = self.number, len(self.number)
        used = np.fromiter(map(number.__getitem__, pieces), "i8", len(pieces))
        if len(number) > known:
            try:
                ids, sizes = self.encode([*islice(reversed(number), len(number) - known)][::-1])
            except BaseException:
                # Later texts must not find pieces without ids.
                self._clear()
                raise
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        sizes = self.sizes[used]
        ends = np.cumsum(sizes)
        flat = self.ids[np.repeat(self.starts[used] - ends + sizes, sizes) + np.arange(sizes.sum())]
        ends = np.concatenate([[0], ends])[np.cumsum([0, *counts])]
        return flat, np.diff(ends)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]
