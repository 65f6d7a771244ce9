"""Expected results for queries over raw dumps and saved reports."""

import json
import re
from collections import Counter, defaultdict
from functools import cache
from xml.etree import ElementTree

from tests.brute_force import ROLE_SCHEMA, ROLES, register_expectation, markup
from tests.brute_force.catalogue import Catalogue, unpack_film
from tests.brute_force.searches import ranked, saved_search_scores


def _element_text(parent, tag):
    text = parent.findtext(tag)
    return text and text.strip(markup.WHITESPACE)


def _parse_record(fragment):
    if "</page>" not in fragment:
        return "truncated", None
    try:
        page = ElementTree.fromstring(f"{fragment.split('</page>')[0]}</page>")
    except ElementTree.ParseError:
        return "malformed", None
    raw_id = _element_text(page, "id") or ""
    revisions = page.findall("revision")
    page_id = int(raw_id) if re.fullmatch("[+-]?[0-9]{1,18}", raw_id) else None
    row = (
        page_id,
        _element_text(page, "title"),
        len(revisions),
        _element_text(revisions[-1], "text") if revisions else None,
    )
    return "incomplete" if None in row else "usable", row


def dump_records(xml, unless=None):
    return [
        _parse_record(fragment)
        for fragment in re.split(r"(?=<page(?:\s[^<>]*)?>)", xml or "")[1:]
        if fragment != unless
    ]


def records_of_file(xml):
    """Parse records as a file reader does, skipping any ``<page>`` immediately followed by ``<page>`` or EOF."""
    return dump_records(
        re.sub(r"<page>(?=<page>|\Z)", "<page>\0", xml or ""), unless="<page>\0"
    )


@cache
def _parse_records_by_file(tables):
    return {file["file_id"]: dump_records(file["xml"]) for file in tables["dump_files"]}


def _iter_films(tables):
    for file_id, records in _parse_records_by_file(tables).items():
        for status, row in records:
            if status == "usable" and markup.is_film(row[3]):
                yield file_id, row[0], row[1], row[3]


@register_expectation("page_id bigint, title string, n_revisions int, text string")
def read_dump(tables):
    return [
        row
        for records in _parse_records_by_file(tables).values()
        for _, row in records
        if row
    ]


@register_expectation(
    "file_id bigint, n_records bigint, n_truncated bigint, n_malformed bigint, n_incomplete bigint, "
    "n_usable bigint, n_repeated bigint, closed boolean"
)
def validate_dump(tables):
    usable_ids = {
        file: [row[0] for status, row in rows if status == "usable"]
        for file, rows in _parse_records_by_file(tables).items()
    }
    id_counts = Counter(
        page_id for page_ids in usable_ids.values() for page_id in page_ids
    )
    for file in tables["dump_files"]:
        status_counts = Counter(
            status for status, _ in _parse_records_by_file(tables)[file["file_id"]]
        )
        yield (
            file["file_id"],
            status_counts.total(),
            *(
                status_counts[status]
                for status in ("truncated", "malformed", "incomplete", "usable")
            ),
            sum(id_counts[page_id] > 1 for page_id in usable_ids[file["file_id"]]),
            (file["xml"] or "").rstrip().endswith("</mediawiki>"),
        )


@register_expectation("file_id bigint, id string, title string, text string")
def stream_parse_dump(tables):
    return [
        (file_id, str(page_id), title, markup.pack(text))
        for file_id, page_id, title, text in _iter_films(tables)
    ]


@register_expectation("id string, title string, text string")
def parse_dump_to_csv(tables):
    return [record[1:] for record in stream_parse_dump(tables)]


@register_expectation("id string, title string, text string")
def summarize_dump_to_csv(tables):
    for _, page_id, title, text in _iter_films(tables):
        yield str(
            page_id
        ), title, f"{markup.build_summary(text)}, movie cast |{markup.format_cast_line(markup.mentions(text))}"


@register_expectation("title string, block string, directory_page_id bigint")
def export_credit_report(tables):
    films = sorted(film[1:] for film in _iter_films(tables))
    directory = {title.lower(): page_id for page_id, title, _ in films}
    for _, title, text in films:
        lines = [
            f"MOVIE NAME: {title}",
            *(f"{role} = {name}" for role, _, name in markup.credits(text)),
        ]
        yield title, "\n".join(lines), directory[title.lower()]


@register_expectation(
    "query_id bigint, rank int, page_id bigint, score double, title string"
)
def dump_to_search_results(tables):
    films = Catalogue(parse_dump_to_csv(tables))
    for query_id, scores in saved_search_scores(tables, films).items():
        yield from ((query_id, *hit, films.titles[hit[1]]) for hit in ranked(scores))


def parse_report_blocks(report):
    """Return (byte offset, title, lines) for each block of a report."""
    blocks, lines, offset = [], [], 0
    for raw_line in re.findall(r"[^\n]*\n|[^\n]+", report or ""):
        line = re.sub(r"\r?\n", "", raw_line)
        if line.startswith("MOVIE NAME: "):
            lines = []
            blocks.append((offset, line.removeprefix("MOVIE NAME: "), lines))
        if line:
            lines.append(line)
        else:
            lines = []
        offset += len(raw_line.encode())
    return blocks


@register_expectation(
    "file_id bigint, block_no int, role string, pos int, title string, name string"
)
def read_credit_report(tables):
    for file in tables["report_files"]:
        for block_no, (_, title, lines) in enumerate(
            parse_report_blocks(file["report"])
        ):
            role_counts = Counter()
            for line in lines[1:]:
                role, _, name = (part.strip(" \t\r") for part in line.partition(" = "))
                if name:
                    yield file["file_id"], block_no, role, role_counts[
                        role
                    ], title, name
                    role_counts[role] += 1


@register_expectation(f"file_id bigint, block_no int, title string, {ROLE_SCHEMA}")
def collect_credits(tables):
    crews = defaultdict(lambda: defaultdict(list))
    for file_id, block_no, role, _, title, name in read_credit_report(tables):
        crews[file_id, block_no, title][role].append(name)
    return [
        (*block_key, *("; ".join(crew[role]) for role in ROLES))
        for block_key, crew in crews.items()
    ]


@register_expectation("request_id bigint, found boolean, file_id bigint, answer string")
def lookup_report_titles(tables):
    latest_by_title = {
        title.lower(): (True, file["file_id"], "\n".join(lines))
        for file in sorted(tables["report_files"], key=lambda file: file["file_id"])
        for _, title, lines in parse_report_blocks(file["report"])
    }
    for request in tables["title_requests"]:
        yield request["request_id"], *latest_by_title.get(
            request["title"] and request["title"].lower(), (False, None, None)
        )


def _reject_json_constant(constant):
    raise ValueError(constant)


@register_expectation("file_id bigint, title_key string, byte_offset bigint")
def read_title_directory(tables):
    for file in tables["report_files"]:
        try:
            offsets = json.loads(
                file["offsets"] or "", parse_constant=_reject_json_constant
            )
        except ValueError:
            continue
        for key, value in offsets.items() if isinstance(offsets, dict) else ():
            yield file["file_id"], key, (
                value if type(value) is int and -(2**63) <= value < 2**63 else None
            )


@register_expectation(
    "request_id bigint, status string, file_id bigint, byte_offset bigint, answer string"
)
def lookup_by_directory(tables):
    entries = {
        key: (file_id, offset)
        for file_id, key, offset in sorted(
            read_title_directory(tables), key=lambda row: row[0]
        )
    }
    blocks = {
        (title.lower(), file["file_id"], offset): "\n".join(lines)
        for file in tables["report_files"]
        for offset, title, lines in parse_report_blocks(file["report"])
    }
    for request in tables["title_requests"]:
        key = request["title"] and request["title"].lower()
        entry = entries.get(key, (None, None))
        block = blocks.get((key, *entry))
        yield request["request_id"], (
            "found" if block else "stale" if key in entries else "unknown"
        ), *entry, block


@register_expectation("id string, title string, text string")
def migrate_legacy_csv(tables):
    for raw_id, title, text in (row.values() for row in tables["packed_films"]):
        if title and text and re.fullmatch("[0-9]{1,18}", raw_id or ""):
            credits = unpack_film(text)
            crew = "|".join(
                f"{role}={', '.join(name for name, _ in credits[role])}"
                for role in ROLES
            )
            yield raw_id, title, f"{crew}|movie cast|{markup.format_cast_line(credits['cast'])}"


@register_expectation(
    "file_id bigint, title_key string, saved_offset bigint, true_offset bigint, status string"
)
def audit_title_offsets(tables):
    saved_offsets = {
        (file_id, key): offset for file_id, key, offset in read_title_directory(tables)
    }
    actual_offsets = {
        (file["file_id"], title.lower()): offset
        for file in tables["report_files"]
        for offset, title, _ in parse_report_blocks(file["report"])
    }
    for key in saved_offsets | actual_offsets:
        saved = saved_offsets.get(key)
        actual = actual_offsets.get(key)
        status = (
            "unlisted"
            if saved is None
            else "no_block" if actual is None else "ok" if saved == actual else "wrong"
        )
        yield *key, saved, actual, status
