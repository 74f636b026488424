"""Check whether two strings are within a given edit distance.

Uses the bit-parallel algorithm of Myers (1999). Each column of the dynamic programming matrix is stored as two
bit vectors, ``vp`` and ``vn``, marking the rows with positive and negative vertical deltas.
"""

from collections import defaultdict

_ANCHOR_LENGTH = 8
_MAX_ANCHOR_OFFSET = 64
_COLUMNS_AT_ONCE = 32, 512
_NARROW_BAND = 256


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return True if the Levenshtein distance is at most ``max_edits``.

    Any alignment gives an upper bound on the distance, so fast ones are tried first and resolve most similar
    pairs in linear time. The final pass uses the widest band that ``max_edits`` allows and is exact.
    """
    slack = max_edits - abs(len(first) - len(second))
    if slack < 0:
        return False
    second, first = sorted(_strip_affixes_and_reverse(first, second), key=len)
    if len(first) <= max_edits or _anchored_cost(first, second, max_edits) <= max_edits:
        return True
    margin = _NARROW_BAND
    while _banded_cost(first, second, min(margin, slack // 2), max_edits) > max_edits:
        if margin >= slack // 2:
            return False
        margin *= 8
    return True


def edit_distance(first: str, second: str) -> int:
    """Return the Levenshtein distance between two strings."""
    second, first = sorted((first, second), key=len)
    return _banded_cost(first, second, len(first), len(first))


def _banded_cost(longer: str, shorter: str, margin: int, limit: int) -> int:
    """Return the cost of an alignment at least as good as any within ``margin`` of the start and end diagonals.

    Costs never decrease along a diagonal, so the search returns early once the cost on the end diagonal exceeds
    ``limit``. Each check is scheduled for roughly when unrelated text would exhaust the remaining edit budget.
    """
    length_diff, match_masks = len(longer) - len(shorter), defaultdict(int)
    start = top = bottom = top_cost = vp = vn = 0
    cost, (min_columns, max_columns) = length_diff, _COLUMNS_AT_ONCE
    while cost <= limit and (
        columns := shorter[
            start : start + min(min_columns + 5 * (limit - cost) // 4, max_columns)
        ]
    ):
        if (stale_rows := start - margin - top) >= max_columns:
            top = top + stale_rows
            top_cost = top_cost + _column_delta(vp, vn, stale_rows)
            vp, vn = vp >> stale_rows, vn >> stale_rows
            match_masks = defaultdict(
                int,
                {
                    char: bits >> stale_rows
                    for char, bits in match_masks.items()
                    if bits
                },
            )
        new_chars = longer[bottom : start + len(columns) + length_diff + margin]
        new_masks = defaultdict(int)
        for row, char in enumerate(new_chars):
            new_masks[char] |= 1 << row
        for char, bits in new_masks.items():
            match_masks[char] |= bits << bottom - top
        vp |= (1 << len(new_chars)) - 1 << bottom - top
        bottom += len(new_chars)

        band_mask = (1 << bottom - top) - 1
        for match_mask in map(match_masks.__getitem__, columns):
            diag_zero = ((match_mask & vp) + vp ^ vp) | match_mask | vn
            hp = (vn | band_mask ^ (diag_zero | vp)) << 1 | 1
            vp = ((diag_zero & vp) << 1 | band_mask ^ (diag_zero | hp)) & band_mask
            vn = diag_zero & hp & band_mask
        start = start + len(columns)
        top_cost = top_cost + len(columns)
        cost = top_cost + _column_delta(vp, vn, start + length_diff - top)
    return cost


def _column_delta(vp: int, vn: int, rows: int) -> int:
    """Sum the vertical deltas over the first ``rows`` rows of a column."""
    row_mask = (1 << rows) - 1
    return (vp & row_mask).bit_count() - (vn & row_mask).bit_count()


def _strip_affixes_and_reverse(first: str, second: str) -> tuple[str, str]:
    """Strip the common prefix and suffix and reverse both strings. This preserves their edit distance."""
    prefix_length = _common_prefix_length(first, second)
    first = first[prefix_length:][::-1]
    second = second[prefix_length:][::-1]
    suffix_length = _common_prefix_length(first, second)
    return first[suffix_length:], second[suffix_length:]


def _common_prefix_length(first: str, second: str) -> int:
    """Find the length of the longest common prefix using binary search."""
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        if second.startswith(first[low:middle], low):
            low = middle
        else:
            high = middle - 1
    return low


def _anchored_cost(first: str, second: str, max_edits: int) -> int:
    """Return an upper bound on the edit distance by greedily matching nearby anchors and replacing the gaps."""
    cost = first_pos = second_pos = 0
    for start in range(0, len(first) - _ANCHOR_LENGTH + 1, _ANCHOR_LENGTH):
        search_end = second_pos + start - first_pos + _MAX_ANCHOR_OFFSET
        if (
            match_pos := second.find(
                first[start : start + _ANCHOR_LENGTH], second_pos, search_end
            )
        ) >= 0:
            cost += max(start - first_pos, match_pos - second_pos)
            first_pos = start + _ANCHOR_LENGTH
            second_pos = match_pos + _ANCHOR_LENGTH
        elif cost + start - first_pos > max_edits:
            break
    return cost + max(len(first) - first_pos, len(second) - second_pos)
