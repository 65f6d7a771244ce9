r"""Parse the search query language into flat clause rows that Spark joins with the index::

    red moon   "red moon"      exact match on a whole value; adjacent unquoted words form one term
    director:...               field override for one clause or group
    red*   r?d   /r.d/         wildcard and regex
    red~   red~1               fuzzy
    [a TO b]   {a TO *}        inclusive, exclusive and open ranges
    *:*                        match all films
    a AND b   a && b   +a      must
    a OR b   a || b   "a" "b"  should
    NOT a   -a   !a            must not
    (...)   ...^2   \(         groups, boosts and escapes

As in classic keyword search, operators have no precedence: AND makes both adjacent operands required.
"""

import re
import string
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

from creditroll.functions.spelling import MAX_EDITS
from creditroll.model import INDEXED_FIELDS

# Maximum group nesting depth in one Spark plan. Deeper groups are evaluated first and their result is materialized.
LEVELS_PER_PLAN = 12

_FIELD = rf"(?:{'|'.join(INDEXED_FIELDS)}):"
_KEYWORD = r"(?:AND|OR|NOT|&&|\|\|)(?![^\s()\"])"
_WORD = rf"(?!{_KEYWORD}|{_FIELD}|[-+!/\[{{]|\*:\*)(?:\\.|[^\s()\"^~\\])++"
_QUOTED = r"\"(?:\\.|[^\"\\])*+\""
_TOKEN = re.compile(
    rf"""\s*+(?:
        (?P<symbol>{_KEYWORD}|[-+!()])
      | (?P<all>\*:\*)
      | (?P<field>{_FIELD})
      | (?P<quoted>{_QUOTED})(?:~[0-9]*)?
      | /(?P<regex>(?:\\.|[^/\\])*+)/
      | (?P<range>[\[{{](?:{_QUOTED}|\\.|[^\]}}\\])*+[\]}}])
      | \^(?P<boost>[0-9]{{1,9}}(?:\.[0-9]+)?)(?![0-9])
      | ~(?P<edits>[0-9]?)(?![0-9.])
      | (?P<words>{_WORD}(?:\s++(?:[-+!/]\s++)?{_WORD})*+)
    )""",
    re.VERBOSE | re.DOTALL,
)
_OCCUR_BY_OPERATOR = {"+": "must", "-": "must_not", "!": "must_not", "NOT": "must_not"}

Tokens = deque[tuple[str, str]]


class QuerySyntaxError(ValueError):
    """Raised when a search query has invalid syntax."""


def _tokenize(query: str) -> Iterator[tuple[str, str]]:
    position, end = 0, len(query.rstrip())
    while position < end:
        token = _TOKEN.match(query, position)
        if not token:
            raise QuerySyntaxError(f"unreadable text at character {position + 1}")
        yield token.lastgroup, token[token.lastgroup]
        position = token.end()


def _consume_token(tokens: Tokens, kind: str, *allowed_values: str) -> str | None:
    """Consume the next token and return its text if it matches ``kind`` and, if given, one of ``allowed_values``."""
    if (
        tokens
        and tokens[0][0] == kind
        and (not allowed_values or tokens[0][1] in allowed_values)
    ):
        return tokens.popleft()[1]
    return None


def _parse_literal(text: str) -> str:
    return re.sub(
        r"(?s)\\(.)",
        r"\1",
        text[1:-1] if re.fullmatch(_QUOTED, text, re.DOTALL) else text,
    )


def _parse_range(text: str) -> dict:
    low, separator, high = (part.strip() for part in text[1:-1].partition(" TO "))
    if not (low and separator and high):
        raise QuerySyntaxError("a range needs two bounds with TO between them")
    low, high = (
        None if bound == "*" else _parse_literal(bound) for bound in (low, high)
    )
    inclusive_flags = {
        "include_lo": text.startswith("["),
        "include_hi": text.endswith("]"),
    }
    return {"kind": "range", "value": low, "value_to": high, **inclusive_flags}


def _words(text: str, max_edits: str | None) -> dict:
    if max_edits is not None:
        return {
            "kind": "fuzzy",
            "value": _parse_literal(text),
            "max_edits": int(max_edits or MAX_EDITS),
        }
    chars = re.findall(r"(?s)\\?.", text.lower())
    if not {"*", "?"} & set(chars):
        return {"kind": "term", "value": _parse_literal(text)}
    if not {r"\*", r"\?"} & set(chars):
        return {"kind": "wildcard", "value": _parse_literal(text)}
    # Wildcard clauses cannot express a literal * or ?, so fall back to a regex.
    literals = (
        f"\\{char[-1]}" if char[-1] in string.punctuation else char[-1]
        for char in chars
    )
    regex_parts = (
        {"*": ".*", "?": "."}.get(char, literal)
        for char, literal in zip(chars, literals, strict=True)
    )
    return {"kind": "regex", "value": "".join(regex_parts)}


def _parse_clause(tokens: Tokens) -> dict:
    match tokens.popleft() if tokens else None:
        case ("all", _):
            return {"kind": "all"}
        case ("quoted", text):
            return {"kind": "term", "value": _parse_literal(text)}
        case ("regex", text):
            return {"kind": "regex", "value": text}
        case ("range", text):
            return _parse_range(text)
        case ("words", text):
            return _words(text, _consume_token(tokens, "edits"))
    raise QuerySyntaxError("a value is missing")


class _ClauseGroup(NamedTuple):
    """Parser state for an open group: its default field, and the clauses and occurrence type of each operand."""

    field: str
    operands: list[list[dict]]
    occurs: list[str]

    def begin_operand(self, tokens: Tokens) -> str:
        """Consume the operators before an operand and return its field."""
        is_required = bool(self.operands) and _consume_token(
            tokens, "symbol", "AND", "&&", "OR", "||"
        ) in ("AND", "&&")
        if is_required and self.occurs[-1] == "should":
            self.occurs[-1] = "must"
        self.occurs.append(
            _OCCUR_BY_OPERATOR.get(
                _consume_token(tokens, "symbol", *_OCCUR_BY_OPERATOR),
                "must" if is_required else "should",
            )
        )
        return (_consume_token(tokens, "field") or self.field).removesuffix(":")

    def end_operand(self, clauses: list[dict], tokens: Tokens) -> None:
        """Append an operand, applying any trailing boost."""
        boost = float(_consume_token(tokens, "boost") or 1)
        self.operands.append(
            [clause | {"boost": clause["boost"] * boost} for clause in clauses]
        )

    def clauses(self) -> list[dict]:
        """Return the completed group's clauses. A group with a single non-negated operand adds no path entry."""
        if self.occurs in (["must"], ["should"]):
            return self.operands[0]
        n_must = self.occurs.count("must")
        return [
            clause
            | {
                "path": [
                    {"operand": index, "occur": self.occurs[index], "n_must": n_must},
                    *clause["path"],
                ]
            }
            for index, clauses in enumerate(self.operands)
            for clause in clauses
        ]


def parse_search(query: str, field: str) -> list[dict]:
    """Parse a query into clauses, using ``field`` as the default field. Groups may nest to any depth.

    Each clause has a ``boost`` that includes the boosts of its enclosing groups, and a ``path`` with one entry
    per enclosing group, outermost first. An entry holds the index of the ``operand`` containing the clause,
    that operand's occurrence type (``occur``), and the group's number of required operands (``n_must``).
    """
    tokens = deque(_tokenize(query))
    group_stack = [_ClauseGroup(field, [], [])]
    while tokens or not group_stack[-1].operands:
        field = group_stack[-1].begin_operand(tokens)
        if _consume_token(tokens, "symbol", "("):
            group_stack.append(_ClauseGroup(field, [], []))
            continue
        group_stack[-1].end_operand(
            [{"field": field, **_parse_clause(tokens), "boost": 1.0, "path": []}],
            tokens,
        )
        while _consume_token(tokens, "symbol", ")"):
            closed_group = group_stack.pop()
            if not group_stack:
                raise QuerySyntaxError("a parenthesis is never opened")
            group_stack[-1].end_operand(closed_group.clauses(), tokens)
    if len(group_stack) > 1:
        raise QuerySyntaxError("a parenthesis is never closed")
    return group_stack[0].clauses()
