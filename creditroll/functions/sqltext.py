"""Small helpers for composing SQL expressions."""

from collections.abc import Iterable, Sequence


def quote(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_all(texts: Iterable[str]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(quote, texts))


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once per row and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(value: str) -> str:
    """Build a select expression that evaluates an expensive ``value`` exactly once per row.

    Predicate pushdown inlines a column's expression into every filter pushed below the projection. Spark
    cannot push those filters below a generator, so the value is wrapped in one that yields a single row.
    """
    return f"explode(array({value}))"


def unpivot(columns: str, rows: Iterable[Sequence[object]]) -> str:
    """Build a select expression that expands each input row into ``rows`` of expressions, aliased as ``columns``."""
    structs = (
        ", ".join(f"{value} AS _{index}" for index, value in enumerate(row))
        for row in rows
    )
    return f"inline(array({', '.join(f'struct({fields})' for fields in structs)})) AS ({columns})"


def find_all(text: str, pattern: str, group: int = 0) -> str:
    """Extract all non-overlapping matches of a Java regular expression, left to right."""
    return f"regexp_extract_all({text}, {quote(pattern)}, {group})"


def find_first(text: str, pattern: str, group: int = 0) -> str:
    """Extract the first match of a Java regular expression, or the empty string if there is none."""
    return f"regexp_extract({text}, {quote(pattern)}, {group})"


def replace_all(text: str, pattern: str, replacement: str) -> str:
    """Replace every match of a Java regular expression in ``text``."""
    return f"regexp_replace({text}, {quote(pattern)}, {quote(replacement)})"


def matches(text: str, pattern: str) -> str:
    """Check whether a Java regular expression matches anywhere in ``text``."""
    return f"rlike({text}, {quote(pattern)})"
