"""Expected results for queries over the page snapshot and its edits."""

import math
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import groupby

from tests.brute_force import ROLE_SCHEMA, ROLES, register_expectation, markup
from tests.brute_force.catalogue import filter_by_edit_distance

CAST_SCHEMA = "page_id bigint, pos int, actor string, character_name string"


@register_expectation("page_id bigint, title string, text string")
def flatten_pages(tables):
    for page in tables["wiki_pages"]:
        last_revision = (page["revision"] or [None])[-1]
        if (
            page["title"] is not None
            and last_revision
            and last_revision["text"] is not None
        ):
            yield page["id"], page["title"], last_revision["text"]


@register_expectation("page_id bigint, title string, text string")
def filter_by_infobox(tables):
    return [page for page in flatten_pages(tables) if markup.is_film(page[2])]


def _get_film_texts(tables):
    return [(page_id, text) for page_id, _, text in filter_by_infobox(tables)]


def _parse_release_date(value):
    for template in value.split("{{")[1:]:
        name, *parts = (part.strip(" ") for part in template.split("}")[0].split("|"))
        if name.lower() == "film date" and parts:
            try:
                return date(
                    *(
                        int(part) if part.isascii() and part.isdigit() else None
                        for part in parts[:3]
                    )
                )
            except (TypeError, ValueError, OverflowError):
                break
    return None


def _split_number_and_suffix(value):
    match = re.search(r"[0-9]+(,[0-9]{3}(?![0-9]))*(\.[0-9]+)?", value)
    if not match:
        return math.inf, ""
    return float(match[0].replace(",", "")), value[match.end() :].lower().replace(
        "&nbsp;", " "
    ).lstrip(" ")


@register_expectation(
    "page_id bigint, title string, released date, runtime_minutes int, budget double, countries string, studios string"
)
def extract_release_facts(tables):
    for page_id, title, text in filter_by_infobox(tables):
        fields = defaultdict(str, reversed(markup.parse_infobox_fields(text)))
        (runtime, unit), (budget, scale) = _split_number_and_suffix(
            fields["runtime"]
        ), _split_number_and_suffix(fields["budget"])
        budget *= {"million": 1e6, "billion": 1e9}.get(scale[:7], 1)
        yield (
            page_id,
            title,
            _parse_release_date(fields["released"]),
            (
                int(runtime)
                if unit.startswith("min") and runtime.is_integer() and runtime < 2**31
                else None
            ),
            budget if budget < math.inf else None,
            *(
                "; ".join(markup.items(fields[key])) or None
                for key in ("country", "studio")
            ),
        )


@register_expectation("n_pages bigint, n_complete bigint, n_films bigint")
def count_films(tables):
    return [
        (
            len(tables["wiki_pages"]),
            len(flatten_pages(tables)),
            len(filter_by_infobox(tables)),
        )
    ]


@register_expectation("page_id bigint, text string, n_links int")
def resolve_links(tables):
    for page_id, _, text in flatten_pages(tables):
        yield page_id, markup.replace_links_with_labels(text), len(
            markup.LINK_PATTERN.findall(text)
        )


@register_expectation("page_id bigint, normalized string")
def normalize_text(tables):
    return [
        (page_id, markup.normalize(text)) for page_id, _, text in flatten_pages(tables)
    ]


@register_expectation("page_id bigint, title_term string, title_key string")
def normalize_titles(tables):
    for page in tables["wiki_pages"]:
        title = page["title"]
        yield page["id"], title and markup.title_term(title), title and title.lower()


@register_expectation("page_id bigint, body string")
def extract_infobox(tables):
    return [
        (page_id, markup.infobox(text)) for page_id, text in _get_film_texts(tables)
    ]


@register_expectation("page_id bigint, field_pos int, key string, value string")
def infobox_fields(tables):
    for page_id, text in _get_film_texts(tables):
        for field_pos, (key, value) in enumerate(markup.parse_infobox_fields(text)):
            if key == "name" or key in ROLES:
                yield page_id, field_pos, key, value


@register_expectation("page_id bigint, field_pos int, pos int, key string, item string")
def split_list_values(tables):
    for page_id, field_pos, key, value in infobox_fields(tables):
        yield from (
            (page_id, field_pos, pos, key, item)
            for pos, item in enumerate(markup.items(value))
        )


@register_expectation("page_id bigint, role string, pos int, name string")
def extract_credits(tables):
    return [
        (page_id, *credit)
        for page_id, text in _get_film_texts(tables)
        for credit in markup.credits(text)
    ]


@register_expectation(
    "role string, n_films bigint, n_with_field bigint, n_with_name bigint, n_credits bigint, n_people bigint"
)
def role_coverage(tables):
    for role in ROLES:
        pages_with_field = {
            page_id for page_id, _, key, _ in infobox_fields(tables) if key == role
        }
        role_credits = [
            (page_id, name.lower())
            for page_id, key, _, name in extract_credits(tables)
            if key == role
        ]
        yield role, len(_get_film_texts(tables)), len(pages_with_field), len(
            dict(role_credits)
        ), len(role_credits), len({name for _, name in role_credits})


@register_expectation(
    "key string, n_fields bigint, n_films bigint, n_filled bigint, is_role boolean"
)
def infobox_key_census(tables):
    entries_by_key = defaultdict(list)
    for page_id, text in _get_film_texts(tables):
        for key, value in markup.parse_infobox_fields(text):
            entries_by_key[key].append((page_id, value))
    for key, entries in entries_by_key.items():
        yield key, len(entries), len(dict(entries)), len(
            {page_id for page_id, value in entries if value}
        ), key in ROLES


def _extract_cast_rows(tables, extractor):
    return [
        (page_id, pos, *member)
        for page_id, text in _get_film_texts(tables)
        for pos, member in enumerate(extractor(text))
    ]


@register_expectation(CAST_SCHEMA)
def extract_cast_mentions(tables):
    return _extract_cast_rows(tables, markup.mentions)


@register_expectation(CAST_SCHEMA)
def extract_cast_section(tables):
    return _extract_cast_rows(tables, markup.section)


@register_expectation(
    "page_id bigint, pos int, title string, actor string, character_name string"
)
def first_cast(tables):
    for page_id, title, text in filter_by_infobox(tables):
        yield from (
            (page_id, pos, title, *member)
            for pos, member in enumerate(markup.mentions(text)[:11])
        )


@register_expectation(
    "page_id bigint, n_mentioned int, n_listed int, n_both int, agreement double"
)
def cast_method_agreement(tables):
    for page_id, text in _get_film_texts(tables):
        mentioned, listed = (
            {actor.lower() for actor, _ in extractor(text)}
            for extractor in (markup.mentions, markup.section)
        )
        yield page_id, len(mentioned), len(listed), len(mentioned & listed), (
            len(mentioned & listed) / len(mentioned | listed)
            if mentioned | listed
            else None
        )


@register_expectation(f"page_id bigint, title string, {ROLE_SCHEMA}, movie_cast string")
def parse_films(tables):
    for page_id, title, text in filter_by_infobox(tables):
        names_by_role = markup.lists(text)
        yield page_id, title, *(
            "; ".join(names_by_role[role]) for role in ROLES
        ), markup.format_cast_line(markup.mentions(text))


@register_expectation("page_id bigint, summary string")
def production_summary(tables):
    return [
        (page_id, markup.build_summary(text))
        for page_id, text in _get_film_texts(tables)
    ]


@register_expectation("id string, title string, text string")
def pack_records(tables):
    return [
        (str(page_id), title, markup.pack(text))
        for page_id, title, text in filter_by_infobox(tables)
    ]


@register_expectation("title_key string, page_id bigint")
def title_directory(tables):
    return {
        title.lower(): page_id
        for page_id, title, _ in sorted(filter_by_infobox(tables))
    }.items()


@register_expectation(f"request_id bigint, page_id bigint, title string, {ROLE_SCHEMA}")
def lookup_titles(tables):
    films_by_title = {
        film[1].lower(): film[:-1] for film in sorted(parse_films(tables))
    }
    for request in tables["title_requests"]:
        if request["title"] is not None and request["title"].lower() in films_by_title:
            yield request["request_id"], *films_by_title[request["title"].lower()]


@register_expectation("request_id bigint, title string")
def missing_titles(tables):
    matched_ids = {row[0] for row in lookup_titles(tables)}
    return [
        (row["request_id"], row["title"])
        for row in tables["title_requests"]
        if row["request_id"] not in matched_ids
    ]


def _page_ids_by_title(tables):
    return {title: page_id for page_id, title, _ in sorted(flatten_pages(tables))}


@register_expectation("page_id bigint, status string, final_page_id bigint, hops int")
def resolve_redirects(tables):
    ids_by_title = _page_ids_by_title(tables)
    redirect_targets = {}
    for page_id, _, text in flatten_pages(tables):
        if text[:9].lower() == "#redirect" and (
            link := markup.LINK_PATTERN.match(text[9:].lstrip(" "))
        ):
            redirect_targets[page_id] = ids_by_title.get(
                markup.parse_link_target(link[1])
            )
    for source_id in redirect_targets:
        visited, page_id = set(), source_id
        while page_id in redirect_targets and page_id not in visited:
            visited.add(page_id)
            page_id = redirect_targets[page_id]
        if page_id is None or page_id in visited:
            yield source_id, "missing" if page_id is None else "loop", None, None
        else:
            yield source_id, "resolved", page_id, len(visited)


@register_expectation(
    "person_page_id bigint, role string, person_title string, n_films bigint"
)
def credits_by_person_page(tables):
    ids_by_title = _page_ids_by_title(tables)
    titles = {page_id: title for page_id, title, _ in flatten_pages(tables)}
    resolved_ids = {
        page_id: final_id for page_id, _, final_id, _ in resolve_redirects(tables)
    }
    films_by_person_role = defaultdict(set)
    for page_id, _, key, value in infobox_fields(tables):
        for link in markup.LINK_PATTERN.findall(value):
            target_id = ids_by_title.get(markup.parse_link_target(link))
            films_by_person_role[resolved_ids.get(target_id, target_id), key].add(
                page_id
            )
    for (page_id, key), film_ids in films_by_person_role.items():
        if page_id in titles and key != "name":
            yield page_id, key, titles[page_id], len(film_ids)


@register_expectation("page_id bigint, title string, text string, rev_id bigint")
def merge_page_edits(tables):
    pages = {page[0]: (*page, None) for page in flatten_pages(tables)}
    snapshot_timestamps = {
        page["id"]: ((page["revision"] or [None])[-1] or {}).get("timestamp")
        for page in tables["wiki_pages"]
    }
    for edit in sorted(
        tables["page_edits"], key=lambda edit: (edit["edited_at"], edit["rev_id"])
    ):
        page_id = edit["page_id"]
        if (
            snapshot_timestamps.get(page_id)
            and edit["edited_at"] <= snapshot_timestamps[page_id]
        ):
            continue
        pages[page_id] = (page_id, edit["title"], edit["text"], edit["rev_id"])
        if edit["deleted"] or None in pages[page_id]:
            del pages[page_id]
    return pages.values()


def _get_current_films(tables):
    return [page for page in merge_page_edits(tables) if markup.is_film(page[2])]


@register_expectation("page_id bigint, title string, text string, rev_id bigint")
def stream_film_upserts(tables):
    return [
        (page_id, title, markup.pack(text), rev_id)
        for page_id, title, text, rev_id in _get_current_films(tables)
    ]


@register_expectation(
    "field string, term string, page_id bigint, dl int, df bigint, n_docs bigint"
)
def refresh_index(tables):
    postings = [
        (field, term, page_id, len(terms))
        for page_id, title, text, _ in _get_current_films(tables)
        for field, terms in markup.terms(title, text).items()
        for term in terms
    ]
    doc_freq = Counter(posting[:2] for posting in postings)
    n_docs = Counter(
        field for field, _ in {(field, page_id) for field, _, page_id, _ in postings}
    )
    return [
        (*posting, doc_freq[posting[:2]], n_docs[posting[0]]) for posting in postings
    ]


def _extract_credit_set(text):
    return (
        {(role, name) for role, _, name in markup.credits(text)}
        if text and markup.is_film(text)
        else set()
    )


@register_expectation("page_id bigint, role string, name string, change string")
def credit_changes(tables):
    before, after = (
        {
            (page[0], *credit)
            for page in pages
            for credit in _extract_credit_set(page[2])
        }
        for pages in (flatten_pages(tables), merge_page_edits(tables))
    )
    return [
        (*credit, "added" if credit in after else "removed")
        for credit in before ^ after
    ]


def _deduplicate_edits(tables):
    edits = {edit["rev_id"]: edit for edit in tables["page_edits"]}.values()
    return sorted(
        edits, key=lambda edit: (edit["page_id"], edit["edited_at"], edit["rev_id"])
    )


@register_expectation(
    "page_id bigint, role string, name string, from_rev_id bigint, valid_from timestamp, valid_to timestamp, "
    "n_versions bigint"
)
def credit_history(tables):
    for page_id, versions in groupby(
        _deduplicate_edits(tables), key=lambda edit: edit["page_id"]
    ):
        open_intervals = defaultdict(list)
        for version in [*versions, {"deleted": True, "edited_at": None}]:
            current_credits = (
                set() if version["deleted"] else _extract_credit_set(version["text"])
            )
            for credit in set(open_intervals) - current_credits:
                interval = open_intervals.pop(credit)
                yield page_id, *credit, interval[0]["rev_id"], interval[0][
                    "edited_at"
                ], version["edited_at"], len(interval)
            for credit in current_credits:
                open_intervals[credit].append(version)


@register_expectation(
    "clause_id bigint, page_id bigint, first_edited_at timestamp, n_edits bigint"
)
def stream_saved_search_alerts(tables):
    alert_clauses = [
        c
        for c in tables["search_clauses"]
        if c["kind"] == "term" and c["occur"] != "must_not"
    ]
    edit_times = defaultdict(list)
    for edit in _deduplicate_edits(tables):
        if (
            edit["deleted"]
            or edit["title"] is None
            or not markup.is_film(edit["text"] or "")
        ):
            continue
        terms = markup.terms(edit["title"], edit["text"])
        for clause in alert_clauses:
            if clause["value"] is not None and clause["value"].lower() in terms.get(
                clause["field"], ()
            ):
                edit_times[clause["clause_id"], edit["page_id"]].append(
                    edit["edited_at"]
                )
    return [
        (*key, min(timestamps), len(timestamps))
        for key, timestamps in edit_times.items()
    ]


@register_expectation(
    "request_id bigint, page_id bigint, title string, matched string, edits int"
)
def rescue_missing_titles(tables):
    film_titles = {page_id: title for page_id, title, _ in filter_by_infobox(tables)}
    resolved_ids = {
        page_id: final_id
        for page_id, _, final_id, _ in resolve_redirects(tables)
        if final_id in film_titles
    }
    aliases = defaultdict(list)
    for page_id, title, _ in flatten_pages(tables):
        if page_id in film_titles:
            aliases[title.lower()].append((0, -page_id, "title"))
            aliases[markup.title_term(title)].append((2, -page_id, "short_title"))
        if page_id in resolved_ids:
            aliases[title.lower()].append((1, -resolved_ids[page_id], "redirect"))
    for request_id, title in missing_titles(tables):
        normalized_title = (title or "").strip(" \t").lower()
        fuzzy_matches = filter_by_edit_distance(normalized_title, aliases, 2).items()
        if candidates := [
            (distance, *film)
            for alias, distance in fuzzy_matches
            for film in aliases[alias]
            if len(normalized_title) > 3 * distance
        ]:
            distance, _, negated_id, match_type = min(candidates)
            yield request_id, -negated_id, film_titles[
                -negated_id
            ], match_type, distance
