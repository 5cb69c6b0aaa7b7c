"""Encode flag sets as short strings and enumerate their subsets, so that similar sets can be found with an equi-join."""

from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations, pairwise
from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.functions.literals import typed_literal
from reelkin.functions.spaces import FlagSpace

_SURROGATES = range(0xD800, 0xE000)


def encode_set(vector_col: str, space: FlagSpace, by_position: bool = False) -> Column:
    """Encode a set as a string with one character per flag. Unlike a hash, it is short and collision-free."""
    code_points = (
        code if code < _SURROGATES.start else code + len(_SURROGATES)
        for code in range(1, space.width + 1)
    )
    if by_position:
        alphabet = typed_literal(list(map(chr, code_points)), "array<string>")
    else:
        alphabet = typed_literal(
            dict(zip(space.names, map(chr, code_points))), "map<string, string>"
        )
    return F.array_join(
        F.sort_array(F.transform(vector_col, lambda flag: alphabet[flag])), ""
    )


def flags_to_positions(vector_col: str, space: FlagSpace) -> Column:
    """Convert flag names to their positions in ``space.names``, which take far fewer bytes."""
    position_type = "smallint" if space.width < 2**15 else "int"
    position_by_name = typed_literal(
        dict(zip(space.names, range(space.width))), f"map<string, {position_type}>"
    )
    return F.transform(vector_col, lambda name: position_by_name[name])


def positions_to_flags(positions_col: str, space: FlagSpace) -> Column:
    """Convert positions back to flag names. Inverse of ``flags_to_positions``."""
    names = typed_literal(list(space.names), "array<string>")
    return F.transform(positions_col, lambda position: names[position.cast("int")])


def enumerate_subsets(text: str, max_deletions: str) -> Column:
    """Return all subsequences of ``text`` with up to ``max_deletions`` characters deleted. Both are SQL expressions."""
    return F.expr(
        f"aggregate(filter(sequence(0, length({text})), place -> place > 0), array(''), (heads, place) -> concat("
        f"transform(heads, head -> concat(head, substr({text}, place, 1))),"
        f"filter(heads, head -> length(head) >= place - {max_deletions})))"
    )


def deletion_combinations(
    size: int, max_deletions: int, padded_length: int
) -> Iterator[tuple[int, ...]]:
    """Yield the 1-based positions for each way to delete up to ``max_deletions`` of ``size`` characters, but never all.

    Tuples are padded to ``padded_length`` with a position past the end of the string.
    """
    for n_deleted in range(min(max_deletions, size - 1) + 1):
        for positions in combinations(range(1, size + 1), n_deleted):
            yield positions + (size + 1,) * (padded_length - n_deleted)


def delete_positions(text: str, positions: Sequence[str]) -> Column:
    """Remove the characters at the ascending ``positions`` from ``text``. All inputs are SQL expressions."""
    bounds = ["0", *positions]
    substrings = [
        f"substr({text}, {start} + 1, {stop} - {start} - 1)"
        for start, stop in pairwise(bounds)
    ]
    return F.concat(
        *map(F.expr, substrings), F.expr(f"substr({text}, {bounds[-1]} + 1)")
    )


def max_deletions_for_budget(size: int, budget: int) -> int:
    """Return the maximum number of deletions for which a set of this size generates at most ``budget`` subsets."""
    subset_counts = accumulate(comb(size, n_deleted) for n_deleted in range(size + 1))
    return next(
        (
            n_deleted - 1
            for n_deleted, n_subsets in enumerate(subset_counts)
            if n_subsets > budget
        ),
        size,
    )
