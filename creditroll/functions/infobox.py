"""Locate an infobox, split it into fields and parse its list values.

Templates can nest to any depth, which a regular expression cannot match. The text is therefore split
into a few coarse chunks first, and the brace depth is tracked across them.
"""

import re
from collections.abc import Iterable

from creditroll.functions.sqltext import (
    find_all,
    find_first,
    let,
    matches,
    quote,
    quote_all,
    replace_all,
)
from creditroll.functions.text import (
    WHITE_SPACE,
    after,
    substring_before,
    count_occurrences,
    trim,
)
from creditroll.functions.wikitext import (
    TEMPLATE_END,
    TEMPLATE_START,
    rewrite_templates,
    split_at_markers,
    decode_braces,
    replace_links_with_labels,
    encode_braces,
    strip_annotations,
    strip_comments,
)

FILM_TEMPLATE = "film"

# Templates whose arguments are list items.
LIST_TEMPLATES = ("plainlist", "ubl", "unbulleted list")

_OPTIONAL_WHITESPACE = r"[ \t\r\n]*+"
_UP_TO_PIPE_OUTSIDE_LINKS = r"((?>[^|\[]+|\[\[[^\[\]]*+\]\]|\[)*+)\|"
_LINE_BREAK_TAG = r"(?i)<br *+/? *+>"
_LIST_ITEM = r"[^* \t\r\n](?:[^\n]*[^ \t\r\n])?"


def _build_name_pattern(template: str) -> str:
    return rf"{_OPTIONAL_WHITESPACE}infobox{_OPTIONAL_WHITESPACE}{re.escape(template)}{_OPTIONAL_WHITESPACE}(?:\||\}}\}})"


def has_infobox(text: str, template: str = FILM_TEMPLATE) -> str:
    """Check whether ``{{Infobox <template>`` occurs outside comments, ignoring case and spacing."""
    return matches(strip_comments(text), r"(?i)\{\{" + _build_name_pattern(template))


def extract_infobox_body(text: str, template: str = FILM_TEMPLATE) -> str:
    """Extract the text between the braces of the first matching infobox, without comments and footnotes.

    The result is null if the infobox is missing or unclosed.
    """
    text_after_open = find_first(
        strip_annotations(text),
        r"(?is)\{\{(" + _build_name_pattern(template) + ".*)",
        1,
    )
    body = f"""aggregate(
        spans,
        named_struct('depth', 1L, 'taken', 0),
        (walk, span) -> if(walk.depth = 0, walk, named_struct(
            'depth', walk.depth + {count_occurrences("span", TEMPLATE_START)} - 1,
            'taken', walk.taken + 1)),
        walk -> if(walk.taken < size(spans), array_join(slice(spans, 1, walk.taken), '{TEMPLATE_END}'), NULL))"""
    return let(
        "spans", f"split({text_after_open}, {quote(re.escape(TEMPLATE_END))})", body
    )


def _escape_nested_pipes(body: str) -> str:
    """Escape pipes inside nested templates as "~p" and literal tildes as "~t"."""
    escaped = "if(stretch.depth > 0, replace(stretch.text, '|', '~p'), stretch.text)"
    return decode_braces(
        f"array_join(transform({split_at_markers(encode_braces(body))}, stretch -> {escaped}), '')"
    )


def _trim_and_unescape(text: str) -> str:
    return f"replace(replace({trim(text, WHITE_SPACE)}, '~p', '|'), '~t', '~')"


def infobox_entries(body: str) -> str:
    """Parse the top-level ``key = value`` fields of an infobox body into an ordered array of (key, value)."""
    raw_fields = find_all(
        f"{_escape_nested_pipes(body)} || '|'", _UP_TO_PIPE_OUTSIDE_LINKS, 1
    )
    return f"""transform(
        filter({raw_fields}, (piece, piece_no) -> piece_no > 0 AND contains(piece, '=')),
        piece -> named_struct(
            'key', lower({_trim_and_unescape(substring_before("piece", "="))}),
            'value', {_trim_and_unescape(after("piece", "="))}))"""


def _arguments_to_lines(arguments: str) -> str:
    return rf"'\n' || replace({arguments}, '|', '\n') || '\n'"


def parse_list_items(value: str) -> str:
    """Split a field value written as a list template, bullets or ``<br>``-separated lines into its items.

    Links are replaced with their labels and all other templates are dropped. Commas are never treated
    as delimiters, because names can contain them.
    """
    without_links = replace_links_with_labels(value)
    expanded = rewrite_templates(without_links, LIST_TEMPLATES, _arguments_to_lines)
    lines = f"if(contains({value}, '{TEMPLATE_START[0]}'), {expanded}, {without_links})"
    return find_all(replace_all(lines, _LINE_BREAK_TAG, "\n"), _LIST_ITEM)


def parse_infobox_lists(
    text: str, keys: Iterable[str], template: str = FILM_TEMPLATE
) -> str:
    """Parse the infobox fields named in ``keys`` into an array of (key, items). The result is never null."""
    return f"""coalesce(
        transform(
            filter({infobox_entries(extract_infobox_body(text, template))}, entry -> entry.key IN ({quote_all(keys)})),
            entry -> named_struct('key', entry.key, 'items', {parse_list_items("entry.value")})),
        array())"""


def get_field_items(field_lists: str, key: str) -> str:
    """Return the items for ``key`` from a :func:`parse_infobox_lists` result, concatenating duplicate keys."""
    return f"flatten(filter({field_lists}, entry -> entry.key = {quote(key)}).items)"
