"""Extract a film's cast from inline mentions or the Cast section, as an array of (actor, character_name)."""

from creditroll.functions.sqltext import find_all, find_first, let, replace_all
from creditroll.functions.text import INLINE_WHITESPACE, after, substring_before, trim
from creditroll.functions.wikitext import replace_links_with_labels, strip_annotations

ACTOR_CHARACTER_SEPARATOR = " as "

# A mention is two capitalised ASCII words, then "as", then two more capitalised words. Any character
# other than an ASCII letter or digit is a word separator.
_WORD = r"[A-Z]\p{Alpha}*+"
_WORD_SEPARATOR = r"\P{Alnum}++"
_MENTION = _WORD_SEPARATOR.join([_WORD, _WORD, "as", _WORD, _WORD])
# Matches the text between consecutive mentions. Each run of letters is tried only once, from its first
# capital, which keeps matching linear in the text length.
_SKIPPED_PREFIX = r"\G(?>[^A-Z]*)(?>\p{Alpha}+[^A-Z]*)*?"

_OPTIONAL_SPACE = r"[ \t\r]*+"
_CAST_HEADING = rf"^{_OPTIONAL_SPACE}(==++){_OPTIONAL_SPACE}cast{_OPTIONAL_SPACE}==++{_OPTIONAL_SPACE}$"
_SAME_OR_HIGHER_HEADING = rf"{_OPTIONAL_SPACE}(?===)(?!\1=).*=={_OPTIONAL_SPACE}$"
_CAST_SECTION = rf"(?dim){_CAST_HEADING}((?:\n(?!{_SAME_OR_HIGHER_HEADING}).*+)*+)"
_BULLET = r"\n\*++([^\n]*+)"
_CAPITALISED_FIRST_WORD = rf"\A{_OPTIONAL_SPACE}(\p{{Lu}}[^ \t\r]*+)"
_NON_SPACE_WORD = r"[^ \t\r]++"

# A character name with more words than this is treated as a description and truncated.
_MAX_NAME_WORDS = 5
_TRUNCATED_NAME_WORDS = 2


def replace_non_alphanumeric(text: str) -> str:
    """Replace each run of characters other than ASCII letters and digits with a single space."""
    return replace_all(text, _WORD_SEPARATOR, " ")


def cast_mentions(text: str) -> str:
    """Extract every "Actor Name as Character Name" phrase on the page, in order and including duplicates."""
    phrases = find_all(text, f"{_SKIPPED_PREFIX}({_MENTION})", 1)
    return f"""transform(
        transform({phrases}, phrase -> {replace_non_alphanumeric("phrase")}),
        phrase -> named_struct(
            'actor', substring_index(phrase, ' ', 2),
            'character_name', substring_index(phrase, ' ', -2)))"""


def extract_mentions_with_context(text: str, n_words: int) -> str:
    """Extract the :func:`cast_mentions` phrases as (lead, phrase, trail), with ``n_words`` words on each side.

    The cleaned text contains only words and spaces, so newlines can delimit the phrases. After splitting, the
    phrases are the odd-indexed elements. Each has five words, which bounds how many elements a context spans.
    """
    delimited_text = replace_all(
        replace_non_alphanumeric(text), f"({_SKIPPED_PREFIX})({_MENTION})", "$1\n$2\n"
    )
    window_size = 2 * (n_words // 5 + 1) + 1
    left_context = f"array_join(slice(pieces, greatest(1, place + 1 - {window_size}), least(place, {window_size})), '')"
    right_context = f"array_join(slice(pieces, place + 2, {window_size}), '')"
    contexts = f"""array_compact(transform(pieces, (piece, place) -> if(place % 2 = 0, NULL, named_struct(
        'lead', substring_index(trim({left_context}), ' ', -{n_words}),
        'phrase', piece,
        'trail', substring_index(trim({right_context}), ' ', {n_words})))))"""
    return let("pieces", rf"split({delimited_text}, '\n')", contexts)


def _extract_character_name(description: str) -> str:
    name_words = find_all("named", _NON_SPACE_WORD)
    truncated_name = f"array_join(slice({name_words}, 1, {_TRUNCATED_NAME_WORDS}), ' ')"
    name_before_comma = let(
        "named",
        trim(substring_before(description, ","), INLINE_WHITESPACE),
        f"if(size({name_words}) > {_MAX_NAME_WORDS}, {truncated_name}, named)",
    )
    return f"if(contains({description}, ','), {name_before_comma}, {find_first(description, _CAPITALISED_FIRST_WORD, 1)})"


def cast_section(text: str) -> str:
    """Parse the "* Actor as Character" bullets under the first Cast heading, including subsections.

    The character name ends at the first comma. If there is no comma, only the first word is used,
    and only if it is capitalised.
    """
    section = find_first(
        replace_links_with_labels(strip_annotations(text)), _CAST_SECTION, 2
    )
    return f"""filter(
        transform(
            filter({find_all(section, _BULLET, 1)}, bullet -> contains(bullet, '{ACTOR_CHARACTER_SEPARATOR}')),
            bullet -> named_struct(
                'actor', {trim(substring_before("bullet", ACTOR_CHARACTER_SEPARATOR), INLINE_WHITESPACE)},
                'character_name', {_extract_character_name(after("bullet", ACTOR_CHARACTER_SEPARATOR))})),
        member -> member.actor != '' AND member.character_name != '')"""


def format_cast(cast: str) -> str:
    """Format a cast array as "Actor as Character; Actor as Character"."""
    return f"array_join(transform({cast}, member -> member.actor || '{ACTOR_CHARACTER_SEPARATOR}' || member.character_name), '; ')"
