"""Whether two texts are a few edits apart, for texts of any length."""

from __future__ import annotations


def edits_within(x: str, y: str, limit: int) -> bool:
    """Whether at most ``limit`` characters inserted, deleted or replaced turn ``x`` into ``y``.

    Close texts are told by a narrow band of the table of distances, and others
    fail there early, so the band grows step by step.
    """
    band = 64
    while band < limit:
        if _within_band(x, y, band):
            return True
        band *= 8
    return _within_band(x, y, limit)


def _within_band(x: str, y: str, limit: int) -> bool:
    """The same, with the whole band of one column of the table in the bits of a few numbers (Hyyrö, 2003)."""
    if len(x) < len(y):
        x, y = y, x
    ahead = len(x) - limit
    if len(y) < ahead or ahead <= 0:
        return ahead <= 0
    width = 2 * limit + 2
    top, every = 1 << width - 1, (1 << width) - 1
    # Where each character stands in the band, as bits, and the column that they were set for.
    seen: dict[str, tuple[int, int]] = {}
    for i, c in enumerate(x[:limit], -limit):
        bits, last = seen.get(c, (0, i))
        seen[c] = bits >> i - last | top, i
    # Steps of the distance down the column: ``more`` where it grows by one, ``less`` where it falls.
    more, less = every ^ (1 << width - limit - 1) - 1, 0
    # The distance at the band's lower edge, and from the last row on along that row. It can only fall by ``len(y) - ahead`` there.
    edits, most = limit, limit + len(y) - ahead
    edge = top
    for i, d in enumerate(y):
        if i < ahead:
            c = x[i + limit]
            bits, last = seen.get(c, (0, i))
            seen[c] = bits >> i - last | top, i
        bits, last = seen.get(d, (0, i))
        free = (((bits >> i - last) & more) + more & every ^ more) | bits >> i - last | less
        right, left = less | every ^ (free | more), free & more
        if i < ahead:
            edits += free < top
        else:
            edge >>= 1
            edits += (right & edge > 0) - (left & edge > 0)
        if edits > most:
            return False
        free >>= 1
        more, less = left | every ^ (free | right), free & right
    return edits <= limit
