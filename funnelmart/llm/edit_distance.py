"""Edit distance up to a threshold, as SQL over built-in functions only."""

from funnelmart.llm.frames import let

MAX_BAND_EDITS = 30


def bounded_distance(one: str, other: str, max_edits: int) -> str:
    """The edits of single characters that turn one into the other, or any number over ``max_edits`` if it is over.

    What the two share at either end cannot add to the distance and is cut off first.
    """
    if not 0 <= max_edits <= MAX_BAND_EDITS:
        raise ValueError(
            f"max_edits must be between 0 and {MAX_BAND_EDITS}, so that the band fits in a long"
        )
    banded = let(
        _band_distance(max_edits),
        down="split(middle_a, '')",
        across="split(middle_b, '')",
    )
    distance = let(
        f"IF(head + tail = least(size_a, size_b), abs(size_a - size_b), {banded})",
        head=_common_affix_length("left", one, other, "least(size_a, size_b)"),
        tail=_common_affix_length("right", one, other, "least(size_a, size_b) - head"),
        middle_a=f"substring({one}, head + 1, size_a - head - tail)",
        middle_b=f"substring({other}, head + 1, size_b - head - tail)",
    )
    close = f"IF(abs(size_a - size_b) > {max_edits}, {max_edits + 1}, {distance})"
    return let(close, size_a=f"length({one})", size_b=f"length({other})")


def letter_parities(text: str) -> str:
    """A long that says which characters the text has an odd number of. One edit flips at most two of its bits."""
    return f"aggregate(split({text}, ''), 0L, (bits, letter) -> bits ^ shiftleft(1L, hash(letter) & 63))"


def _common_affix_length(side: str, one: str, other: str, limit: str) -> str:
    """How many characters, up to ``limit``, agree at the ``left`` or ``right`` end; by binary search."""
    longer = "found + shiftleft(1, bit)"
    has_end = "startswith" if side == "left" else "endswith"
    agree = f"{longer} <= {limit} AND {has_end}({other}, {side}({one}, {longer}))"
    return f"aggregate(sequence(int(log2({limit} + 1)), 0, -1), 0, (found, bit) -> IF({agree}, {longer}, found))"


def _band_distance(max_edits: int) -> str:
    """The distance between the character arrays ``down`` and ``across``, or more than ``max_edits`` if it is more.

    This is the bit-vector algorithm of Myers (1999) in the diagonal band of Hyyrö (2003). A column's cells in the
    band are the bits of a long: ``rises`` and ``falls`` mark those one above or below the cell over them, and
    ``level`` those equal to their diagonal neighbour. ``edits`` follows the diagonal that ends in the last cell,
    and as it never falls, the work stops once it is over the threshold.
    """
    width = 2 * max_edits + 1
    band = (1 << width) - 1
    above_table = (1 << max_edits) - 1
    start = f"""named_struct(
        'rises', {band ^ above_table}L, 'falls', {above_table}L, 'edits', abs(size(down) - size(across)))"""
    matches = (
        f"IF(get(down, at + {bit - max_edits}) = across[at], {1 << bit}L, 0L)"
        for bit in range(width)
    )
    step = let(
        f"""named_struct(
            'rises', (level & state.rises | ~(shiftright(level, 1) | grows)) & {band}L,
            'falls', shiftright(level, 1) & grows,
            'edits', state.edits + 1 - getbit(level, {max_edits} + size(down) - size(across)))""",
        equal=" | ".join(matches),
        level=f"((((equal & state.rises) + state.rises) ^ state.rises) | equal | state.falls) & {band}L",
        grows="state.falls | ~(level | state.rises)",
    )
    columns = "sequence(0, size(across) - 1)"
    return f"aggregate({columns}, {start}, (state, at) -> IF(state.edits > {max_edits}, state, {step})).edits"
