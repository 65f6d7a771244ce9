"""Reference implementation of the wikitext parsing rules, scanning a single text from left to right."""

import re

from tests.brute_force import ROLES

WHITESPACE = " \t\r\n"
INFOBOX_START_PATTERN = re.compile(
    r"\{\{[ \t\r\n]*infobox[ \t\r\n]*film[ \t\r\n]*(\||\}\})", re.IGNORECASE | re.ASCII
)
LINK_PATTERN = re.compile(r"\[\[([^\[\]]*)\]\]")


def strip_comments(text):
    parts = []
    while "<!--" in text:
        head, _, rest = text.partition("<!--")
        parts.append(head)
        text = rest.partition("-->")[2]
    return "".join(parts) + text


def strip_refs(text):
    parts = []
    while tag := re.search(r"(?i)<ref(?=[ \t\r\n/>])[^>]*>", text):
        head = text[: tag.start()]
        text = text[tag.end() :]
        parts.append(head)
        if not tag[0].endswith("/>"):
            closing_tag = re.search(r"(?i)</ref>", text)
            parts.append("" if closing_tag else tag[0])
            text = text[closing_tag.end() :] if closing_tag else text
    return "".join(parts) + text


def is_film(text):
    return bool(INFOBOX_START_PATTERN.search(strip_comments(text)))


def replace_links_with_labels(text):
    return LINK_PATTERN.sub(lambda link: link[1].split("|")[-1], text)


def parse_link_target(link_body):
    return re.split("[|#]", link_body)[0].replace("_", " ").strip(" ")


def infobox(text):
    text = strip_refs(strip_comments(text))
    if start_match := INFOBOX_START_PATTERN.search(text):
        text, depth = text[start_match.start() :], 0
        for braces in re.finditer(r"\{\{|\}\}", text):
            depth += 1 if braces[0] == "{{" else -1
            if depth == 0:
                return text[2 : braces.start()]
    return None


def parse_infobox_fields(text):
    body = infobox(text) or ""
    link_positions = {
        position
        for link in LINK_PATTERN.finditer(body)
        for position in range(*link.span())
    }
    splits, depth = [], 0
    for token in re.finditer(r"\{\{|\}\}|\|", body):
        depth += {"{{": 1, "}}": -1, "|": 0}[token[0]]
        if token[0] == "|" and depth == 0 and token.start() not in link_positions:
            splits.append(token.start())
    fields = [
        body[start + 1 : end].partition("=")
        for start, end in zip(splits, [*splits[1:], len(body)], strict=False)
    ]
    return [
        (key.strip(WHITESPACE).lower(), value.strip(WHITESPACE))
        for key, separator, value in fields
        if separator
    ]


def items(value):
    text, template_starts = "", []
    for token in re.split(r"(\{\{|\}\})", replace_links_with_labels(value)):
        if token == "}}" and template_starts:
            start = template_starts.pop()
            name, *arguments = text[start + 2 :].split("|")
            is_list = name.strip(WHITESPACE).lower() in (
                "plainlist",
                "ubl",
                "unbulleted list",
            )
            text = text[:start] + ("\n".join(["", *arguments, ""]) if is_list else "")
            continue
        if token == "{{":
            template_starts.append(len(text))
        text += token
    entries = (
        entry.lstrip("* \t\r").rstrip(" \t\r")
        for entry in re.split(r"(?i)\n|<br */? *>", text)
    )
    return [entry for entry in entries if entry]


def lists(text):
    items_by_field = {key: [] for key in ["name", *ROLES]}
    for key, value in parse_infobox_fields(text):
        if key in items_by_field:
            items_by_field[key] += items(value)
    return items_by_field


def credits(text):
    items_by_field = lists(text)
    return [
        (role, pos, name)
        for role in ROLES
        for pos, name in enumerate(items_by_field[role])
    ]


def find_mention_positions(words):
    """Yield (start word index, actor's first name, character's last name) for each cast mention in ``words``."""
    i, n_consumed = 0, 0
    while i + 4 < len(words):
        first, second, separator, third, fourth = words[i : i + 5]
        is_candidate = separator == "as" and all(
            word.isalpha() and word[0].isupper() for word in (second, third)
        )
        start = (
            re.split("[0-9]", first[n_consumed:])[-1].lstrip(
                "abcdefghijklmnopqrstuvwxyz"
            )
            if is_candidate
            else ""
        )
        if start and fourth[:1].isupper():
            end = re.split("[0-9]", fourth)[0]
            yield i, start, end
            i, n_consumed = i + 4, len(end)
        else:
            i, n_consumed = i + 1, 0


def mentions(text):
    words = re.split("[^A-Za-z0-9]+", text)
    return [
        (f"{start} {words[i + 1]}", f"{words[i + 3]} {end}")
        for i, start, end in find_mention_positions(words)
    ]


def _iter_section_lines(text):
    section_level = None
    for line in replace_links_with_labels(strip_refs(strip_comments(text))).split("\n"):
        stripped = line.strip(" \t\r")
        if stripped.startswith("==") and stripped.endswith("=="):
            heading_level = len(stripped) - len(stripped.lstrip("="))
            if section_level and heading_level <= section_level:
                return
            if (
                not section_level
                and stripped.strip("=").strip(" \t\r").lower() == "cast"
            ):
                section_level = heading_level
        elif section_level:
            yield line


def section(text):
    cast = []
    for line in _iter_section_lines(text):
        left, _, right = line.partition(" as ")
        if "," in right:
            character = right.split(",")[0].strip(" \t\r")
        else:
            character = re.split("[ \t\r]+", right.strip(" \t\r"))[0]
            character = character if character[:1].isupper() else ""
        if len(words := re.split("[ \t\r]+", character)) > 5:
            character = " ".join(words[:2])
        actor = left.lstrip("*").strip(" \t\r")
        if line.startswith("*") and actor and character:
            cast.append((actor, character))
    return cast


def normalize(text):
    return re.sub(r"[^a-z0-9()*=|]+", " ", text.lower())


def title_term(title):
    return title.lower().split("(")[0].strip(" ") or title.lower()


def format_cast_line(cast):
    return "; ".join(f"{actor} as {character}" for actor, character in cast)


def build_summary(text):
    fields = [
        f"{key} = {' '.join(names)}" for key, names in lists(text).items() if names
    ]
    return normalize(" | ".join(["production info", *fields]))


def pack(text):
    items_by_field = lists(text)
    return (
        "|".join(f"{role}={', '.join(items_by_field[role])}" for role in ROLES)
        + "|movie cast|"
        + format_cast_line(mentions(text))
    )


def terms(title, text):
    items_by_field = lists(text)
    names = {role: items_by_field[role] for role in ROLES[:3]} | {
        "movie_cast": [actor for actor, _ in mentions(text)]
    }
    return {"title": {title_term(title)}} | {
        field: {name.lower() for name in names[field]} for field in names
    }
