"""Serialize and parse packed records, which store a film's crew and cast in a single CSV field.

Records are written as::

    director=A|producer=B, C|screenplay=|...|editing=|movie cast|D as E; F as G

Legacy records can also be read. They are enclosed in square brackets, end their lists with a trailing
comma and keep names in ``target|label`` form.
"""

from creditroll.functions.cast import ACTOR_CHARACTER_SEPARATOR, format_cast
from creditroll.functions.sqltext import find_all, find_first
from creditroll.functions.text import SPACE_AND_TAB, after, substring_before, trim
from creditroll.model import ROLES

CAST_MARKER = "|movie cast|"

_NEXT_ROLE = "(?:" + "|".join(ROLES) + ")="
# Captures the last non-blank pipe-delimited part of each comma-separated item, trimmed.
_NAME = r"(?<![^,|])[ \t]*+((?>[^,|]*[^,| \t]))[| \t]*+(?:,|\z)"


def format_packed_record() -> str:
    """Serialize a row with one array column per role and a ``movie_cast`` column into a packed record."""
    crew = ", ".join(f"'{role}=' || array_join({role}, ', ')" for role in ROLES)
    return f"concat_ws('|', {crew}) || '{CAST_MARKER}' || {format_cast('movie_cast')}"


def strip_brackets(text: str) -> str:
    """Strip the enclosing brackets of a legacy record. The closing bracket may be missing due to truncation."""
    return f"if(startswith({text}, '['), substr({text}, 2, length({text}) - if(endswith({text}, ']'), 2, 1)), {text})"


def unpack_names(record: str, role: str) -> str:
    """Extract the names listed for ``role``. The field is located by key because names may contain pipes."""
    value = find_first(
        substring_before(record, CAST_MARKER),
        rf"(?:\A|\|){role}=((?:[^|]++|\|(?!{_NEXT_ROLE}))*+)",
        1,
    )
    return find_all(value, _NAME, 1)


def unpack_cast(record: str) -> str:
    """Extract the (actor, character_name) entries from a record."""
    return f"""filter(
        transform(
            filter(split({after(record, CAST_MARKER)}, ';'), entry -> contains(entry, '{ACTOR_CHARACTER_SEPARATOR}')),
            entry -> named_struct(
                'actor', {trim(substring_before("entry", ACTOR_CHARACTER_SEPARATOR), SPACE_AND_TAB)},
                'character_name', {trim(after("entry", ACTOR_CHARACTER_SEPARATOR), SPACE_AND_TAB)})),
        member -> member.actor != '')"""
