"""SQL expression builders for generic wiki markup: comments, footnotes, links, templates and redirects.

The patterns use possessive quantifiers to avoid backtracking and JVM stack growth on long pages.
"""

from collections.abc import Callable, Sequence

from creditroll.functions.sqltext import find_all, find_first, let, matches, replace_all
from creditroll.functions.text import after, substring_before, count_occurrences

TEMPLATE_START = "{{"
TEMPLATE_END = "}}"

_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_REF_START = r"<ref(?=[ \t\r\n/>])[^>]*+"
_REF = rf"(?is){_REF_START}>(?:(?<=/>)|.*?</ref>)"
# After the last </ref>, only self-closing tags are removed. Other tags are captured as group 1 and preserved.
_THROUGH_LAST_REF_END = r"(?is)\A.*</ref>"
_UNPAIRED_REF = rf"(?i){_REF_START}(?<=/)>|({_REF_START})"
_LINK = r"\[\[([^\[\]]*+)\]\]"
_LINK_WITH_LABEL = r"\[\[(?:[^\[\]|]*+\|)*+([^\[\]|]*+)\]\]"
_REDIRECT = r"(?i)\A#redirect *+" + _LINK

# Template braces are encoded as markers so that removing a template cannot join single braces into a new delimiter.
OPEN_MARKER = "~o"
CLOSE_MARKER = "~c"
_NON_MARKER = "[^~]++|~[^oc]"
_UP_TO_MARKER = f"(?:{_NON_MARKER})*+(?:{OPEN_MARKER}|{CLOSE_MARKER})?"
# aggregate() copies its accumulator at every step, so templates up to this depth are removed by linear-time regexes.
_TYPICAL_NESTING_DEPTH = 4

_TAG_SPLIT_THRESHOLD = 100


def strip_comments(text: str) -> str:
    """Remove ``<!-- -->`` comments from ``text``. An unclosed comment extends to the end of the text."""
    return f"if(contains({text}, '<!--'), {replace_all(text, _COMMENT, '')}, {text})"


def _strip_refs(text: str) -> str:
    """Remove ``<ref>`` footnotes from ``text``.

    Scanning for the end of every unclosed tag is quadratic, so pages with many tags are first split after the
    last ``</ref>``.
    """
    stripped_tail = replace_all(
        f"substr({text}, length(paired) + 1)", _UNPAIRED_REF, "$1"
    )
    stripped_parts = f"{replace_all('paired', _REF, '')} || {stripped_tail}"
    split_expr = let("paired", find_first(text, _THROUGH_LAST_REF_END), stripped_parts)
    return f"if({count_occurrences(text, '<')} <= {_TAG_SPLIT_THRESHOLD}, {replace_all(text, _REF, '')}, {split_expr})"


def strip_annotations(text: str) -> str:
    """Remove comments and ``<ref>`` footnotes from ``text``. Unclosed ``<ref>`` tags are preserved."""
    stripped = let("uncommented", strip_comments(text), _strip_refs("uncommented"))
    return f"if(contains({text}, '<'), {stripped}, {text})"


def replace_links_with_labels(text: str) -> str:
    """Replace each ``[[target|label]]`` link in ``text`` with its display label."""
    return replace_all(text, _LINK_WITH_LABEL, "$1")


def links(text: str) -> str:
    """Extract the content between the brackets of each link in ``text``."""
    return find_all(text, _LINK, 1)


def extract_link_target(link: str) -> str:
    """Extract the target page title from an element of :func:`links`."""
    return (
        f"trim(replace({substring_before(substring_before(link, '|'), '#')}, '_', ' '))"
    )


def extract_redirect_target(text: str) -> str:
    """Extract the target title of a ``#REDIRECT`` page, or null for any other page."""
    target = extract_link_target(f"get({find_all(text, _REDIRECT, 1)}, 0)")
    return f"if(startswith({text}, '#'), {target}, NULL)"


def encode_braces(text: str) -> str:
    """Replace double braces in ``text`` with markers, escaping existing tildes as "~t"."""
    escaped = f"replace({text}, '~', '~t')"
    return f"replace(replace({escaped}, '{TEMPLATE_START}', '{OPEN_MARKER}'), '{TEMPLATE_END}', '{CLOSE_MARKER}')"


def decode_braces(encoded: str) -> str:
    """Convert markers back to double braces. Tildes remain escaped."""
    return f"replace(replace({encoded}, '{OPEN_MARKER}', '{TEMPLATE_START}'), '{CLOSE_MARKER}', '{TEMPLATE_END}')"


def split_at_markers(encoded: str) -> str:
    """Split encoded text after each marker into an array of (place, depth, text) segments.

    ``depth`` is the number of open templates. It needs no running count: a segment's overall index and its index
    among segments with the same marker type determine how many opening and closing markers precede it.
    """

    def with_depth(predicate: str, depth: str) -> str:
        segment = (
            f"named_struct('place', cut.place, 'depth', {depth}, 'text', cut.text)"
        )
        return (
            f"transform(filter(cuts, cut -> {predicate}), (cut, n_alike) -> {segment})"
        )

    is_closing = f"endswith(cut.text, '{CLOSE_MARKER}')"
    closing = with_depth(is_closing, "cut.place - 2 * n_alike")
    opening = with_depth(f"NOT {is_closing}", "2 * n_alike - cut.place")
    segments = f"transform({find_all(encoded, _UP_TO_MARKER)}, (cut, place) -> named_struct('place', place, 'text', cut))"
    return let("cuts", segments, f"sort_array({opening} || {closing})")


def _decode_unmatched_markers(encoded: str) -> str:
    """Convert unmatched markers back to braces. Sorting by nesting level makes matching markers adjacent."""
    by_level = f"""sort_array(transform({split_at_markers(encoded)}, stretch -> named_struct(
        'level', stretch.depth - int(endswith(stretch.text, '{CLOSE_MARKER}')),
        'place', stretch.place,
        'text', stretch.text)))"""
    neighbor = (
        f"get(by_level, mark_no + if(endswith(mark.text, '{CLOSE_MARKER}'), -1, 1))"
    )
    text = f"if({neighbor}.level = mark.level, mark.text, {decode_braces('mark.text')})"
    resolved = f"transform(by_level, (mark, mark_no) -> named_struct('place', mark.place, 'text', {text}))"
    return let("by_level", by_level, f"array_join(sort_array({resolved}).text, '')")


def rewrite_templates(
    text: str, names: Sequence[str], rewrite: Callable[[str], str]
) -> str:
    """Rewrite the closed ``{{...}}`` templates listed in lower-case ``names`` and drop all others, innermost first.

    ``rewrite`` maps an expression for a template's arguments to an expression for its replacement. Unmatched braces
    are preserved. Templates that the regex passes cannot remove are handled by ``aggregate()``, whose accumulator
    holds the text of the innermost open template and a stack of the enclosing texts.
    """
    name_pattern = (
        rf"[ \t\r\n]*+(?i:{'|'.join(names)})[ \t\r\n]*+(?:\||{CLOSE_MARKER}|\z)"
    )
    encoded = encode_braces(text)
    for _ in range(_TYPICAL_NESTING_DEPTH):
        encoded = replace_all(
            encoded,
            f"{OPEN_MARKER}(?!{name_pattern})(?:{_NON_MARKER})*+{CLOSE_MARKER}",
            "",
        )
    replacement = f"if({matches('open.text', '^' + name_pattern)}, {rewrite(after('open.text', '|'))}, '')"
    rewritten = f"""aggregate(
        {find_all(encoded, f"{OPEN_MARKER}|{CLOSE_MARKER}|(?:{_NON_MARKER})++")},
        named_struct('text', '', 'around', CAST(array() AS array<string>)),
        (open, token) -> CASE
            WHEN token = '{OPEN_MARKER}' THEN named_struct('text', '', 'around', array(open.text) || open.around)
            WHEN token = '{CLOSE_MARKER}' AND size(open.around) > 0 THEN named_struct(
                'text', open.around[0] || {replacement},
                'around', slice(open.around, 2, size(open.around)))
            ELSE named_struct('text', open.text || token, 'around', open.around)
        END,
        open -> concat_ws('{OPEN_MARKER}', reverse(open.around), open.text))"""
    return f"replace({decode_braces(rewritten)}, '~t', '~')"


def prose(text: str) -> str:
    """Extract a page's prose by removing comments and closed templates at any nesting depth."""
    balanced = _decode_unmatched_markers(encode_braces(strip_comments(text)))
    top_level_text = f"array_join(filter({split_at_markers(balanced)}, stretch -> stretch.depth = 0).text, '')"
    return f"replace(replace({top_level_text}, '{OPEN_MARKER}', ''), '~t', '~')"
