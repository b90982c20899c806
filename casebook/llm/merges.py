"""What the merge order of a byte-pair vocabulary says about neighbouring tokens.

Encoding merges the best-ranked pair first, leftmost on ties. Merges on either side
of a border do not influence each other until one crosses it. A row of tokens is
therefore the encoding of its text exactly when every two neighbours are the
encoding of theirs, and the last token of each prefix follows from these pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

# A part of a token that touches its edge: when it came to be and when it was merged on.
Part = tuple[str | bytes, float, float]


class Merges:
    """``rank(joined)`` is the place of a merge by its result, or None if there is none."""

    def __init__(self, rank: Callable[[str | bytes], float | None]):
        self.rank = rank
        self.edges: dict[str | bytes, tuple[list[Part], list[Part]] | None] = {}

    def apply(self, text: str | bytes, down_to: int = 1) -> list:
        """Merge ``text`` from its single characters or bytes, at most to ``down_to`` parts."""
        parts = [text[i : i + 1] for i in range(len(text))]
        ranks = [self.rank(a + b) for a, b in zip(parts, parts[1:])]
        while len(parts) > down_to and (found := [r for r in ranks if r is not None]):
            i = ranks.index(min(found))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.rank(parts[i - 1] + parts[i])
            if i < len(ranks):
                ranks[i] = self.rank(parts[i] + parts[i + 1])
        return parts

    def adjoin(self, left: str | bytes, right: str | bytes) -> bool:
        """Whether the two tokens stay apart when encoded together; ``left`` may be empty."""
        before, after = self._edges(left) if left else None, self._edges(right)
        if before is None or after is None:
            return self.apply(left + right) == ([left, right] if left else [right])
        for a, made_a, gone_a in before[1]:
            for b, made_b, gone_b in after[0]:
                rank = self.rank(a + b)
                if rank is not None and (at := max(rank, made_a, made_b)) < gone_a and at <= gone_b:
                    return False
        return True

    def _edges(self, token: str | bytes) -> tuple[list[Part], list[Part]] | None:
        """Parts at the left and the right edge, or None if the merges of ``token`` are out of order."""
        if token not in self.edges:
            self.edges[token] = self._find_edges(token)
        return self.edges[token]

    def _find_edges(self, token: str | bytes) -> tuple[list[Part], list[Part]] | None:
        if len(token) == 1:
            return [(token, -1, math.inf)], [(token, -1, math.inf)]
        rank, parts = self.rank(token), self.apply(token, down_to=2)
        if rank is None or len(parts) > 2:
            return None
        sides = []
        for side, part in enumerate(parts):
            edges = self._edges(part)
            if edges is None or edges[side][-1][1] >= rank:
                return None
            *inner, (_, made, _) = edges[side]
            sides.append([*inner, (part, made, rank), (token, rank, math.inf)])
        return sides[0], sides[1]
