"""Fuzzy string matching: edit distance, and blocking keys for joining similar strings.

An edit inserts, deletes or substitutes one code point or transposes two adjacent ones, and no substring
is edited twice (optimal string alignment).
"""

from itertools import combinations, product
from typing import NamedTuple

from creditroll.functions.sqltext import let

MAX_EDITS = 2

# Number of code points each edit operation consumes in the first and second string:
# substitution, deletion, insertion, transposition.
_EDIT_OPERATIONS = "array(array(1, 1), array(1, 0), array(0, 1), array(2, 2))"
# Spark's levenshtein takes quadratic time, even with a threshold.
_MAX_LEVENSHTEIN_LENGTH = 200


def common_prefix_length(a: str, b: str) -> str:
    """Return the length of the common prefix of two strings, in code points."""
    char_matches = f"zip_with(split({a}, ''), split({b}, ''), (of_a, of_b) -> of_a <=> of_b AND of_a != '')"
    return f"int(array_position(concat({char_matches}, array(false)), false) - 1)"


def _strip_common_affixes(a: str, b: str) -> str:
    """Strip the common prefix and suffix from both strings and return the remainders as a struct (a, b)."""
    rest_a = f"substr({a}, head + 1)"
    rest_b = f"substr({b}, head + 1)"
    stripped_pair = f"""named_struct(
        'a', substr({a}, head + 1, length({a}) - head - tail),
        'b', substr({b}, head + 1, length({b}) - head - tail))"""
    suffix_length = common_prefix_length(f"reverse({rest_a})", f"reverse({rest_b})")
    return let(
        "head", common_prefix_length(a, b), let("tail", suffix_length, stripped_pair)
    )


def may_be_within_max_edits(a: str, b: str) -> str:
    """Build a cheap prefilter that accepts every pair of strings within two edits.

    The threshold is doubled because ``levenshtein`` counts a transposition as two edits.
    """
    return f"(length({a}) > {_MAX_LEVENSHTEIN_LENGTH} OR levenshtein({a}, {b}, {2 * MAX_EDITS}) >= 0)"


def edit_distance(a: str, b: str) -> str:
    """Return the edit distance between two strings, or null if it exceeds two.

    After stripping the common prefix and suffix, the remainders must be a single edit, or be equal apart from
    one edit at each end.
    """
    distance = f"""CASE
        WHEN greatest(length(core.a), length(core.b)) < 2 THEN int(core.a != core.b)
        WHEN length(core.a) = 2 AND core.a = reverse(core.b) THEN 1
        WHEN exists({_EDIT_OPERATIONS}, front -> exists({_EDIT_OPERATIONS}, back ->
            length(core.a) >= front[0] + back[0]
            AND length(core.a) - front[0] - back[0] = length(core.b) - front[1] - back[1]
            AND (front[0] < 2 OR left(core.a, 2) = reverse(left(core.b, 2)))
            AND (back[0] < 2 OR right(core.a, 2) = reverse(right(core.b, 2)))
            AND substr(core.a, front[0] + 1, length(core.a) - front[0] - back[0])
                = substr(core.b, front[1] + 1, length(core.b) - front[1] - back[1]))) THEN 2
    END"""
    return f"if({may_be_within_max_edits(a, b)}, {let('core', _strip_common_affixes(a, b), distance)}, NULL)"


def similarity(distance: str, a: str, b: str) -> str:
    """Return 1 minus the edit distance divided by the length of the longer string."""
    return f"(1 - {distance} / greatest(length({a}), length({b})))"


class MaskLayout(NamedTuple):
    """Two masked segment indices, the text's length difference from the term, and the offset of its middle part."""

    early: int
    late: int
    growth: int
    shift: int


class MaskedJoinKeys(NamedTuple):
    """Join keys such that a term shares at least one with every string within two edits of it.

    The term is split into ``segments`` parts. Two edits affect at most two of them, so one key is built per
    pair of segments by masking that pair and hashing the rest. More segments produce more keys but fewer
    false positives. With only two segments, the key depends on the term's length alone.
    """

    segments: int

    def term_layouts(self) -> list[MaskLayout]:
        """Return the mask layouts for an indexed term."""
        return [
            MaskLayout(early, late, 0, 0)
            for early, late in combinations(range(self.segments), 2)
        ]

    def value_layouts(self) -> list[MaskLayout]:
        """Return the mask layouts for a query value, allowing for either edit to have changed its length."""
        return sorted(
            {
                MaskLayout(
                    early,
                    late,
                    first_delta + second_delta,
                    first_delta if late > early + 1 else 0,
                )
                for early, late in combinations(range(self.segments), 2)
                for first_delta, second_delta in product((-1, 0, 1), repeat=2)
            }
        )

    def key(self, text: str) -> str:
        """Compute the join key of ``text``. The row must have the :class:`MaskLayout` fields as columns.

        The code point after each masked segment is also masked, since a transposition may cross the boundary.
        """
        term_length = f"(length({text}) - growth)"

        def segment_start(segment: str) -> str:
            return f"int(({segment}) * {term_length} div {self.segments})"

        prefix = f"left({text}, {segment_start('early')})"
        middle = f"substr({text}, {segment_start('early + 1')} + 2 + shift, {segment_start('late')} - {segment_start('early + 1')} - 1)"
        suffix = f"right({text}, {term_length} - {segment_start('late + 1')} - 1)"
        return f"xxhash64({term_length}, early, late, {prefix}, {middle}, {suffix})"


def _get_outer_thirds(text: str, term_length: str) -> tuple[str, str]:
    """Return the first and last thirds of ``text``.

    The last third omits its first code point, since a transposition may cross the boundary.
    """
    return (
        f"left({text}, int({term_length} div 3))",
        f"right({text}, int({term_length} - 2 * {term_length} div 3 - 1))",
    )


def get_trisection_layouts(max_length_delta: int) -> list[tuple[int, int, int]]:
    """Return ``third, growth, shift`` layouts for two edits that each change length by up to ``max_length_delta``."""
    delta_pairs = list(
        product(range(-max_length_delta, max_length_delta + 1), repeat=2)
    )
    return sorted(
        {
            (third, first + second, first if third == 1 else 0)
            for third in range(3)
            for first, second in delta_pairs
        }
    )


def trisection_key(text: str, *extra_keys: str) -> str:
    """Hash ``extra_keys`` with one third of ``text``. The row must have the :func:`get_trisection_layouts` columns.

    Two edits leave at least one third of a term intact. This produces far fewer keys than
    :class:`MaskedJoinKeys`, but they are far less selective.
    """
    term_length = f"(length({text}) - growth)"
    prefix, suffix = _get_outer_thirds(text, term_length)
    start, stop = (f"int({third} * {term_length} div 3)" for third in (1, 2))
    middle = f"substr({text}, {start} + 2 + shift, {stop} - {start} - 1)"
    segment = f"CASE third WHEN 0 THEN {prefix} WHEN 1 THEN {middle} ELSE {suffix} END"
    return f"xxhash64({', '.join([*extra_keys, term_length, 'third', segment])})"


def canonical_shared_third(value: str, term: str) -> str:
    """Pick one of the thirds that two similar strings share, to deduplicate pairs that match on several keys."""
    (prefix, suffix), (term_prefix, term_suffix) = (
        _get_outer_thirds(text, f"length({term})") for text in (value, term)
    )
    return f"CASE WHEN {prefix} = {term_prefix} THEN 0 WHEN {suffix} = {term_suffix} THEN 2 ELSE 1 END"


def deletion_key(text: str, position: str) -> str:
    """Hash ``text`` with the code point at the 1-based ``position`` deleted. Position 0 deletes nothing.

    Strings one edit apart always share at least one such key.
    """
    return f"xxhash64(left({text}, {position} - 1) || substr({text}, {position} + 1))"
