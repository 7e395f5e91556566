"""Banded alignment of two token sequences."""

from collections.abc import Hashable, Sequence

_INITIAL_BAND_WIDTH = 64
# Bounds on the columns processed per band shift. More columns mean fewer shifts, but more bitmasks
# in memory.
_FEWEST_COLUMNS, _MOST_COLUMNS = 256, 2048


def is_within_edit_distance(
    a: Sequence[Hashable], b: Sequence[Hashable], max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between `a` and `b` is at most `max_distance`.

    Starts with a narrow band, since any alignment found is an upper bound on the distance. A match
    is ruled out only once the band reaches `max_distance`, which covers every qualifying alignment.
    """
    if abs(len(a) - len(b)) > max_distance:
        return False
    band_width = min(abs(len(a) - len(b)) + _INITIAL_BAND_WIDTH, max_distance)
    while banded_edit_distance(a, b, band_width) > max_distance:
        if band_width == max_distance:
            return False
        band_width = min(4 * band_width, max_distance)
    return True


def banded_edit_distance(
    a: Sequence[Hashable], b: Sequence[Hashable], band_width: int
) -> int:
    """Return the cost of an alignment at least as good as any within `band_width` of the diagonal.

    Uses Myers' bit-parallel algorithm (1999). The bit vectors `vp` and `vn` mark positive and
    negative vertical deltas for the rows from `top` to `bottom`, `hp` and `hn` mark the horizontal
    deltas, and `d0` marks zero diagonal deltas. `cost` is the cost at row `top`.
    """
    top = bottom = vp = vn = cost = 0
    stride = min(max(band_width, _FEWEST_COLUMNS), _MOST_COLUMNS)
    for left in range(0, len(b), stride):
        columns = b[left : left + stride]

        rows_added = min(len(a), left + len(columns) + band_width) - bottom
        vp |= _low_bit_mask(rows_added) << (bottom - top)
        bottom += rows_added
        rows_dropped = min(max(left - band_width, 0), bottom) - top
        cost += (vp & _low_bit_mask(rows_dropped)).bit_count() - (
            vn & _low_bit_mask(rows_dropped)
        ).bit_count()
        vp = vp >> rows_dropped
        vn = vn >> rows_dropped
        top = top + rows_dropped

        band_mask = _low_bit_mask(bottom - top)
        match_masks = dict.fromkeys(columns, 0)
        for row, token in enumerate(a[top:bottom]):
            if token in match_masks:
                match_masks[token] |= 1 << row
        for token in columns:
            match_mask = match_masks[token]
            d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            hp = ((vn | (band_mask ^ (d0 | vp))) << 1) | 1
            hn = (vp & d0) << 1
            vp = (hn | (band_mask ^ (d0 | hp))) & band_mask
            vn = hp & d0 & band_mask
        cost += len(columns)
    return cost + vp.bit_count() - vn.bit_count() + len(a) - bottom


def _low_bit_mask(num_bits: int) -> int:
    return (1 << num_bits) - 1
