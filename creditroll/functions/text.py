"""String helpers for trimming, extracting substrings and normalising text and titles."""

from creditroll.functions.sqltext import find_all, quote, replace_all

SPACE_AND_TAB = " \t"
INLINE_WHITESPACE = " \t\r"
WHITE_SPACE = " \t\r\n"

# Characters removed by normalisation: everything except lowercase ASCII letters, digits and infobox punctuation.
# Java checks explicitly listed characters against a single bitset, about twice as fast as ranges such as a-z0-9.
_NOISE_CHARS = "[^abcdefghijklmnopqrstuvwxyz0123456789()*=|]+"


def trim(text: str, characters: str) -> str:
    """Strip any of ``characters`` from both ends of ``text``."""
    return f"btrim({text}, {quote(characters)})"


def substring_before(text: str, separator: str) -> str:
    """Return the substring before the first ``separator``, or all of ``text`` if it is not found."""
    return f"substring_index({text}, {quote(separator)}, 1)"


def after(text: str, separator: str) -> str:
    """Return the substring after the first ``separator``, or the empty string if it is not found."""
    return f"substr({text}, length({substring_before(text, separator)}) + {len(separator) + 1})"


def count_occurrences(text: str, substring: str) -> str:
    """Count the non-overlapping occurrences of ``substring`` in ``text``, left to right."""
    removed_bytes = (
        f"octet_length({text}) - octet_length(replace({text}, {quote(substring)}, ''))"
    )
    return f"(({removed_bytes}) div {len(substring.encode())})"


def normalized(text: str) -> str:
    """Lowercase ``text``, keep ASCII words and field punctuation, and collapse every other run into one space."""
    return replace_all(f"lower({text})", _NOISE_CHARS, " ")


def words(text: str) -> str:
    """Tokenize ``text`` into distinct runs of Unicode letters and digits."""
    tokens = find_all(text, r"[\p{L}\p{Nd}]+")
    return f"array_distinct({tokens})"


def distinct_lower(names: str) -> str:
    """Lowercase and deduplicate an array of strings."""
    return f"array_distinct(transform({names}, spelling -> lower(spelling)))"


def title_key(title: str) -> str:
    """Return the lookup key for the title directory: the full title, lowercased."""
    return f"lower({title})"


def title_term(title: str) -> str:
    """Return the index term for a title: lowercased, without a suffix such as "(1979 film)".

    A title that starts with a parenthesis would become empty, so it is kept whole.
    """
    key = title_key(title)
    return f"coalesce(nullif(trim({substring_before(key, '(')}), ''), {key})"
