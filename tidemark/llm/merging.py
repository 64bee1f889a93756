"""Byte-pair merging, and the rule that decides which pieces may follow each other.

Merging a text greedily gives pieces t1 .. tn exactly when every neighbouring
pair (ti, ti+1), merged on its own, stays that pair.  So a text can be cut from
left to right: each prefix has one last piece, found from the last pieces of
shorter prefixes, without looking at the rest of the text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

MAX_PAIRS = 300_000


def best_merge(pieces: Sequence[str],
               rank: Callable[[str, str], float | None]) -> tuple[float, int] | None:
    """Lowest rank among neighbouring pairs, and the place of its leftmost pair."""
    return min(((r, i) for i in range(len(pieces) - 1)
                if (r := rank(pieces[i], pieces[i + 1])) is not None), default=None)


class NeighbourRule:
    """Whether a piece may follow another one (None: the start of the text).
    Ranks are whole numbers from 0 on.

    The merges that made two neighbouring pieces are undone, latest first.  If the
    symbols beside the boundary could have been merged across it before the merge
    just undone, greedy merging would have done that instead.
    """

    def __init__(self, rank: Callable[[str, str], float | None]):
        self.rank = rank
        self.made: dict[str, tuple[float, str, str] | None] = {}
        self.known: dict[tuple[str | None, str], bool] = {}

    def origin(self, piece: str) -> tuple[float, str, str] | None:
        """The last merge that makes a piece: its rank and halves; a single symbol
        has rank -1, and a piece that merging never makes gives None."""
        made = self.made.get(piece, False)
        if made is False:
            last = (-1, piece, piece)
            pieces = list(piece)
            while len(pieces) > 1:
                step = best_merge(pieces, self.rank)
                if step is None:
                    break
                r, i = step
                last = (r, pieces[i], pieces[i + 1])
                pieces[i:i + 2] = [pieces[i] + pieces[i + 1]]
            made = self.made[piece] = last if len(pieces) == 1 else None
        return made

    def allows(self, before: str | None, piece: str) -> bool:
        pair = (before, piece)
        allowed = self.known.get(pair)
        if allowed is None:
            if len(self.known) > MAX_PAIRS:
                self.known.clear()
            allowed = self.known[pair] = self.decide(before, piece)
        return allowed

    def decide(self, left: str | None, right: str) -> bool:
        """The same without remembering it."""
        origin, rank = self.origin, self.rank
        right_made = origin(right)
        if left is None or right_made is None:
            return right_made is not None
        left_made, limit = origin(left), math.inf
        while True:
            across = rank(left, right)
            if across is not None and across < limit:
                return False
            if left_made[0] > right_made[0]:
                limit, _, left = left_made
                left_made = origin(left)
            elif right_made[0] >= 0:
                # of equal ranks the leftmost is merged first, so the boundary before this one
                limit, right, _ = right_made
                limit += 0.5
                right_made = origin(right)
            else:
                return True


def prefixes_of(pieces) -> set[str]:
    """All proper, non-empty prefixes of the pieces."""
    return {piece[:k] for piece in pieces for k in range(1, len(piece))}
