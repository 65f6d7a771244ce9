"""Expected search results, computed by evaluating every clause against every term."""

import re
import unicodedata
from collections import Counter, defaultdict
from functools import cache

from tests.brute_force import register_expectation, markup
from tests.brute_force.catalogue import (
    STORED_FIELDS_SCHEMA,
    bm25,
    catalogue,
    top_k_by_count,
    filter_by_edit_distance,
)

FIELD_BY_MENU_OPTION = {
    "1": "title",
    "2": "director",
    "3": "producer",
    "4": "screenplay",
}
MATCH_SCHEMA = "clause_id bigint, page_id bigint, score double"


def _is_in_range(term, clause):
    low, high = (
        bound and bound.lower()
        for bound in (clause.get("value"), clause.get("value_to"))
    )
    meets_lower_bound = low is None or (
        term > low if clause.get("include_lo") is False else term >= low
    )
    return meets_lower_bound and (
        high is None
        or (term < high if clause.get("include_hi") is False else term <= high)
    )


def _filter_by_regex(terms, pattern):
    try:
        return filter(re.compile(pattern, re.DOTALL).fullmatch, terms)
    except re.error:
        return []


def _get_matching_terms(terms, clause):
    kind, value = clause["kind"], clause.get("value")
    if kind == "range":
        return {term: 1 for term in terms if _is_in_range(term, clause)}
    if value is None:
        return {}
    if kind == "regex":
        return dict.fromkeys(_filter_by_regex(terms, value), 1)
    value = value.lower()
    if kind == "prefix":
        return {term: 1 for term in terms if term.startswith(value)}
    if kind == "wildcard":
        return dict.fromkeys(
            _filter_by_regex(
                terms,
                "".join({"*": ".*", "?": "."}.get(c, re.escape(c)) for c in value),
            ),
            1,
        )
    if kind == "fuzzy" and value:
        max_edits = (
            2
            if clause.get("max_edits") is None
            else max(0, min(2, clause["max_edits"]))
        )
        fuzzy_matches = filter_by_edit_distance(value, terms, max_edits)
        return {
            term: 1 - distance / max(len(term), len(value))
            for term, distance in fuzzy_matches.items()
        }
    return {}


def score_clause(films, clause):
    if clause["kind"] == "all":
        scores = dict.fromkeys(films.titles, 1)
    elif clause["kind"] == "term":
        scores = films.scores(
            clause["field"], clause["value"] and clause["value"].lower()
        )
    else:
        postings, scores = films.postings.get(clause["field"], {}), {}
        for term, score in sorted(
            _get_matching_terms(postings, clause).items(), key=lambda item: item[1]
        ):
            scores.update(dict.fromkeys(postings[term], score))
    boost = 1.0 if clause.get("boost") is None else clause["boost"]
    return {page_id: boost * score for page_id, score in scores.items()}


def combine(clause_scores):
    """Compute a boolean query's page scores from the (occur, scores) pair of each clause."""
    required = [set(scores) for occur, scores in clause_scores if occur == "must"]
    page_ids = (
        set.intersection(*required)
        if required
        else set().union(*(scores for _, scores in clause_scores))
    )
    page_ids = page_ids.difference(
        *(scores for occur, scores in clause_scores if occur == "must_not")
    )
    return {
        page_id: sum(scores.get(page_id, 0.0) for _, scores in clause_scores)
        for page_id in page_ids
    }


def ranked(scores, k=50):
    top_ids = sorted(scores, key=lambda page_id: (-round(scores[page_id], 6), page_id))[
        :k
    ]
    return [(rank, page_id, scores[page_id]) for rank, page_id in enumerate(top_ids, 1)]


@cache
def saved_search_scores(tables, films=None):
    clause_scores_by_query = defaultdict(list)
    for clause in tables["search_clauses"]:
        clause_scores_by_query[clause["query_id"]].append(
            (clause["occur"], score_clause(films or catalogue(tables), clause))
        )
    return {
        query_id: combine(clause_scores)
        for query_id, clause_scores in clause_scores_by_query.items()
    }


def _iter_matches_by_kind(tables, kind):
    for clause in tables["search_clauses"]:
        if clause["kind"] == kind:
            yield from (
                (clause["clause_id"], *match)
                for match in score_clause(catalogue(tables), clause).items()
            )


@register_expectation(MATCH_SCHEMA)
def match_term(tables):
    return _iter_matches_by_kind(tables, "term")


@register_expectation(MATCH_SCHEMA)
def match_prefix(tables):
    return _iter_matches_by_kind(tables, "prefix")


@register_expectation(MATCH_SCHEMA)
def match_wildcard(tables):
    return _iter_matches_by_kind(tables, "wildcard")


@register_expectation(MATCH_SCHEMA)
def match_regex(tables):
    return _iter_matches_by_kind(tables, "regex")


@register_expectation(MATCH_SCHEMA)
def match_range(tables):
    return _iter_matches_by_kind(tables, "range")


@register_expectation(MATCH_SCHEMA)
def match_all(tables):
    return _iter_matches_by_kind(tables, "all")


@register_expectation(MATCH_SCHEMA)
def match_fuzzy(tables):
    return _iter_matches_by_kind(tables, "fuzzy")


@register_expectation("query_id bigint, page_id bigint, score double")
def match_boolean(tables):
    return [
        (query_id, *match)
        for query_id, scores in saved_search_scores(tables).items()
        for match in scores.items()
    ]


@register_expectation(
    f"query_id bigint, rank int, page_id bigint, score double, title string, {STORED_FIELDS_SCHEMA}"
)
def search_batch(tables):
    for query_id, scores in saved_search_scores(tables).items():
        yield from (
            (query_id, *hit, *catalogue(tables).stored(hit[1]))
            for hit in ranked(scores)
        )


@register_expectation("query_id bigint, n_hits bigint, n_matches bigint")
def count_hits(tables):
    return [
        (query_id, min(len(scores), 50), len(scores))
        for query_id, scores in saved_search_scores(tables).items()
    ]


@register_expectation(
    "query_id bigint, field string, rank int, term string, n_films bigint"
)
def search_facets(tables):
    for query_id, scores in saved_search_scores(tables).items():
        for field in ("director", "producer", "screenplay", "movie_cast"):
            counts = Counter(
                term
                for page_id in scores
                for term in catalogue(tables).terms[page_id][field]
            )
            yield from (
                (query_id, field, *facet) for facet in top_k_by_count(counts, 10)
            )


@cache
def _get_term_hits(tables, field, term):
    films = catalogue(tables)
    return [(*hit, *films.stored(hit[1])) for hit in ranked(films.scores(field, term))]


@register_expectation(
    f"rank int, page_id bigint, score double, title string, {STORED_FIELDS_SCHEMA}"
)
def top_films_of_director(tables):
    return _get_term_hits(tables, "director", "orvel tandrisk")


@cache
def requests(tables):
    """Deduplicate the logged search requests and add ``status``, ``field`` and ``value`` to each."""
    resolved, last_field_by_session = [], {}
    unique_requests = {
        request["request_id"]: request for request in tables["search_requests"]
    }.values()
    for request in sorted(
        unique_requests,
        key=lambda request: (request["asked_at"], request["request_id"]),
    ):
        option = request["menu_option"]
        session_id = request["session_id"]
        value = request["query_text"]
        if option in FIELD_BY_MENU_OPTION:
            last_field_by_session[session_id] = FIELD_BY_MENU_OPTION[option]
        field = None if option == "q" else last_field_by_session.get(session_id)
        status = (
            "chosen"
            if option in FIELD_BY_MENU_OPTION
            else "quit" if option == "q" else "carried" if field else "failed"
        )
        if value is not None:
            value = re.sub(r'(?s)\A"(.*)"\Z', r"\1", value.strip(" \t")).lower()
        resolved.append(request | {"status": status, "field": field, "value": value})
    return resolved


@register_expectation(
    "request_id bigint, session_id bigint, status string, field string, value string"
)
def resolve_search_requests(tables):
    return [
        (r["request_id"], r["session_id"], r["status"], r["field"], r["value"])
        for r in requests(tables)
    ]


@register_expectation(
    f"request_id bigint, rank int, page_id bigint, score double, title string, {STORED_FIELDS_SCHEMA}"
)
def search_saved_index(tables):
    return [
        (r["request_id"], *hit)
        for r in requests(tables)
        for hit in _get_term_hits(tables, r["field"], r["value"])
    ]


@register_expectation(
    "request_id bigint, field string, n_hits int, best_page_id bigint, best_title string"
)
def stream_search_answers(tables):
    for request in requests(tables):
        if request["status"] == "chosen":
            hits = _get_term_hits(tables, request["field"], request["value"])
            top_hit = (hits[0][1], hits[0][3]) if hits else (None, None)
            yield request["request_id"], request["field"], len(hits), *top_hit


@register_expectation(
    "hour_start timestamp, field string, n_requests bigint, n_unanswered bigint"
)
def stream_search_volume(tables):
    unanswered_flags = defaultdict(list)
    for request in requests(tables):
        if request["status"] == "chosen":
            hour = request["asked_at"].replace(minute=0, second=0, microsecond=0)
            unanswered_flags[hour, request["field"]].append(
                not _get_term_hits(tables, request["field"], request["value"])
            )
    return [(*key, len(flags), sum(flags)) for key, flags in unanswered_flags.items()]


def _parse_clause(text):
    kind_by_pattern = {
        r"\*:\*": "all",
        '"(?P<value>.*)"': "term",
        "/(?P<value>.*)/": "regex",
        r"\[(?P<value>.*?) TO (?P<value_to>.*)\]": "range",
        "(?P<value>.*)~(?P<edits>[12]?)": "fuzzy",
        "(?P<value>.*[*?].*)": "wildcard",
    }
    for pattern, kind in kind_by_pattern.items():
        if match := re.fullmatch(pattern, text, re.DOTALL):
            return {
                "kind": kind,
                "max_edits": int(match.groupdict().get("edits") or 2),
                **match.groupdict(),
            }
    return {"kind": "term", "value": text}


@register_expectation(
    "request_id bigint, rank int, field string, kind string, page_id bigint, score double"
)
def search_typed_operators(tables):
    for request in requests(tables):
        if not request["field"] or request["query_text"] is None:
            continue
        text = request["query_text"].strip(" \t")
        prefix, colon, rest = text.partition(":")
        has_field_prefix = colon and prefix in [
            *FIELD_BY_MENU_OPTION.values(),
            "movie_cast",
        ]
        clause = {
            "field": prefix if has_field_prefix else request["field"],
            **_parse_clause(rest if has_field_prefix else text),
        }
        if has_field_prefix or clause["kind"] != "term":
            for rank, *hit in ranked(score_clause(catalogue(tables), clause)):
                yield request["request_id"], rank, clause["field"], clause["kind"], *hit


def _words(text):
    return set(
        "".join(
            c if c.isalpha() or unicodedata.category(c) == "Nd" else " " for c in text
        ).split()
    )


@register_expectation("value string, rank int, page_id bigint, score double")
def search_title_words(tables):
    title_words = {
        page_id: _words(markup.title_term(title))
        for page_id, title in catalogue(tables).titles.items()
    }
    doc_freq = Counter(word for words in title_words.values() for word in words)
    n_docs = sum(map(bool, title_words.values()))
    for value in {
        r["value"] for r in requests(tables) if r["field"] == "title" and r["value"]
    }:
        query_words = _words(value)
        scores = {
            page_id: sum(
                bm25(doc_freq[word], len(words), n_docs, doc_freq.total() / n_docs)
                for word in query_words
            )
            for page_id, words in title_words.items()
            if query_words and query_words <= words
        }
        yield from ((value, *hit) for hit in ranked(scores))


@register_expectation(
    "field string, value string, n_requests bigint, n_sessions bigint, other_fields string"
)
def unanswered_searches(tables):
    postings = catalogue(tables).postings
    sessions_by_query = defaultdict(list)
    for request in requests(tables):
        if (
            request["field"]
            and request["value"]
            and request["value"] not in postings.get(request["field"], ())
        ):
            sessions_by_query[request["field"], request["value"]].append(
                request["session_id"]
            )
    for (field, value), session_ids in sessions_by_query.items():
        yield field, value, len(session_ids), len(set(session_ids)), ",".join(
            sorted(f for f in postings if value in postings[f])
        )


@register_expectation(
    "field string, value string, suggestion string, edits int, df bigint"
)
def suggest_spelling(tables):
    for field, value, *_ in unanswered_searches(tables):
        postings = catalogue(tables).postings.get(field, {})
        candidates = [
            (term, distance, len(postings[term]))
            for term, distance in filter_by_edit_distance(value, postings, 2).items()
        ]
        yield field, value, *min(
            candidates,
            key=lambda candidate: (candidate[1], -candidate[2], candidate[0]),
            default=(None, None, None),
        )
