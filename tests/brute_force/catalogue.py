"""Expected results for queries over packed films: records, the search index, people and the collaboration graph."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tests.brute_force import ROLES, register_expectation, markup

STORED_FIELDS_SCHEMA = (
    "director string, producer string, screenplay string, movie_cast string"
)


def edit_distance(a, b):
    dp = [[i + j for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            costs = [
                dp[i - 1][j] + 1,
                dp[i][j - 1] + 1,
                dp[i - 1][j - 1] + (a[i - 1] != b[j - 1]),
            ]
            if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
                costs.append(dp[i - 2][j - 2] + 1)
            dp[i][j] = min(costs)
    return dp[-1][-1]


def filter_by_edit_distance(value, candidates, max_edits):
    """Map each candidate within ``max_edits`` of ``value`` to its edit distance.

    The bitmask prefilter is safe because one edit changes the character set by at most two elements.
    """
    bitmask = _character_bitmask(value)
    prefiltered = (
        other
        for other in candidates
        if abs(len(other) - len(value)) <= max_edits
        and (bitmask ^ _character_bitmask(other)).bit_count() <= 2 * max_edits
    )
    return {
        other: distance
        for other in prefiltered
        if (distance := edit_distance(value, other)) <= max_edits
    }


@cache
def _character_bitmask(text):
    return sum({1 << ord(character) % 61 for character in text})


def unpack_film(text):
    if text.startswith("["):
        text = text[1:].removesuffix("]")
    crew, _, cast = text.partition("|movie cast|")
    parts_by_role, current_parts = {}, []
    for part in crew.split("|"):
        key, separator, value = part.partition("=")
        if separator and key in ROLES:
            current_parts = [value]
            parts_by_role.setdefault(key, current_parts)
        else:
            current_parts.append(part)
    crew_credits = {}
    for role in ROLES:
        raw_names = "|".join(parts_by_role.get(role, [])).split(",")
        names = [
            raw_name.rstrip("| \t").split("|")[-1].strip(" \t")
            for raw_name in raw_names
        ]
        crew_credits[role] = [(name, None) for name in names if name]
    entries = [
        [part.strip(" \t") for part in entry.split(" as ", 1)]
        for entry in cast.split(";")
        if " as " in entry
    ]
    return crew_credits | {
        "cast": [(actor, character) for actor, character in entries if actor]
    }


class Catalogue:
    """In-memory film catalogue and inverted index built from packed records."""

    def __init__(self, records):
        complete = [record for record in records if all(record)]
        valid = [
            (text, title, int(raw_id))
            for raw_id, title, text in complete
            if re.fullmatch("[0-9]{1,18}", raw_id)
        ]
        self.records = {
            page_id: (title, text) for text, title, page_id in sorted(valid)
        }
        self.titles = {page_id: title for page_id, (title, _) in self.records.items()}
        self.credits = {
            page_id: unpack_film(text) for page_id, (_, text) in self.records.items()
        }
        self.roles = {
            page_id: {
                role: {name.lower() for name, _ in names}
                for role, names in credits.items()
            }
            for page_id, credits in self.credits.items()
        }
        self.people = {
            page_id: set().union(*roles.values())
            for page_id, roles in self.roles.items()
        }
        self.films_of = defaultdict(set)
        self.terms = {}
        self.postings = defaultdict(lambda: defaultdict(dict))
        for page_id, roles in self.roles.items():
            for person in self.people[page_id]:
                self.films_of[person].add(page_id)
            self.terms[page_id] = {role: roles[role] for role in ROLES[:3]} | {
                "title": {markup.title_term(self.titles[page_id])},
                "movie_cast": roles["cast"],
            }
            for field, terms in self.terms[page_id].items():
                for term in terms:
                    self.postings[field][term][page_id] = len(terms)
        n_docs = {
            field: sum(bool(terms[field]) for terms in self.terms.values())
            for field in self.postings
        }
        self.field_stats = {
            field: (n, sum(map(len, self.postings[field].values())) / n)
            for field, n in n_docs.items()
        }

    def scores(self, field, term):
        postings = self.postings.get(field, {}).get(term, {})
        return {
            page_id: bm25(len(postings), dl, *self.field_stats[field])
            for page_id, dl in postings.items()
        }

    def stored(self, page_id):
        credits = self.credits[page_id]
        crew = (
            "; ".join(name for name, _ in credits[role]) or None for role in ROLES[:3]
        )
        return (
            self.titles[page_id],
            *crew,
            markup.format_cast_line(credits["cast"]) or None,
        )

    def collaborators(self, person):
        return set().union(
            *(self.people[page_id] for page_id in self.films_of[person])
        ) - {person}

    def distances(self, source):
        distances, queue = {source: 0}, [source]
        for person in queue:
            for neighbour in self.collaborators(person) - distances.keys():
                distances[neighbour] = distances[person] + 1
                queue.append(neighbour)
        return distances

    def similar(self, threshold):
        n_shared = Counter(
            pair
            for films in self.films_of.values()
            for pair in combinations(sorted(films), 2)
        )
        pairs = (
            (a, b, n, n / len(self.people[a] | self.people[b]))
            for (a, b), n in n_shared.items()
            if n >= 3
        )
        return [pair for pair in pairs if pair[3] >= threshold]


def bm25(df, dl, n_docs, avgdl):
    return math.log(1 + (n_docs - df + 0.5) / (df + 0.5)) / (
        1 + 1.2 * (0.25 + 0.75 * dl / avgdl)
    )


def top_k_by_count(counts, k):
    """Return (rank, key, count) for the ``k`` highest counts, breaking ties by ascending key."""
    top_keys = sorted(counts, key=lambda key: (-counts[key], key))[:k]
    return [(rank, key, counts[key]) for rank, key in enumerate(top_keys, 1)]


@cache
def catalogue(tables):
    return Catalogue(
        (row["id"], row["title"], row["text"]) for row in tables["packed_films"]
    )


@register_expectation("page_id bigint, title string, text string")
def combine_packed_csv(tables):
    return [(page_id, *record) for page_id, record in catalogue(tables).records.items()]


@register_expectation(
    "page_id bigint, role string, pos int, name string, character_name string"
)
def unpack_records(tables):
    for page_id, credits in catalogue(tables).credits.items():
        yield from (
            (page_id, role, pos, *entry)
            for role in credits
            for pos, entry in enumerate(credits[role])
        )


@register_expectation(
    f"page_id bigint, title string, title_term string, {STORED_FIELDS_SCHEMA}"
)
def search_documents(tables):
    films = catalogue(tables)
    return [
        (page, title, markup.title_term(title), *films.stored(page)[1:])
        for page, title in films.titles.items()
    ]


@register_expectation("page_id bigint, title string, title_term string")
def filter_title_contains(tables):
    return [
        document[:3]
        for document in search_documents(tables)
        if "terminator" in document[2]
    ]


@register_expectation(
    "field string, term string, page_id bigint, dl int, df bigint, n_docs bigint, title string"
)
def index_packed_csv(tables):
    films = catalogue(tables)
    for field, term, df, n_docs, _ in index_stats(tables):
        for page_id, dl in films.postings[field][term].items():
            yield field, term, page_id, dl, df, n_docs, films.titles[page_id]


@register_expectation("field string, term string, page_id bigint, dl int")
def build_postings(tables):
    return [posting[:4] for posting in index_packed_csv(tables)]


@register_expectation(
    "field string, term string, df bigint, n_docs bigint, avgdl double"
)
def index_stats(tables):
    films = catalogue(tables)
    for field, stats in films.field_stats.items():
        yield from (
            (field, term, len(pages), *stats)
            for term, pages in films.postings[field].items()
        )


@register_expectation("field string, term string, page_id bigint, score double")
def score_bm25(tables):
    for field, term, *_ in index_stats(tables):
        yield from (
            (field, term, *hit) for hit in catalogue(tables).scores(field, term).items()
        )


@register_expectation("field string, prefix string, rank int, term string, df bigint")
def autocomplete_terms(tables):
    completions = defaultdict(dict)
    for field, term, df, *_ in index_stats(tables):
        for length in range(1, 6):
            completions[field, term[:length]][term] = df
    return [
        (*key, *entry)
        for key, counts in completions.items()
        for entry in top_k_by_count(counts, 10)
    ]


@register_expectation(
    "person string, page_id bigint, title string, roles string, n_films bigint"
)
def person_filmography(tables):
    films = catalogue(tables)
    for person, pages in films.films_of.items():
        for page_id in pages:
            roles = sorted(
                role
                for role, people in films.roles[page_id].items()
                if person in people
            )
            yield person, page_id, films.titles[page_id], ",".join(roles), len(pages)


@register_expectation(
    "role string, rank int, person string, n_films bigint, share double"
)
def top_people_per_role(tables):
    for role in [*ROLES, "cast"]:
        people_per_film = [
            roles[role] for roles in catalogue(tables).roles.values() if roles[role]
        ]
        counts = Counter(person for people in people_per_film for person in people)
        yield from (
            (role, *entry, entry[2] / len(people_per_film))
            for entry in top_k_by_count(counts, 50)
        )


@register_expectation(
    "director string, person string, role string, n_films bigint, share double"
)
def director_collaborators(tables):
    films = catalogue(tables).roles.values()
    director_counts = Counter(
        director for roles in films for director in roles["director"]
    )
    collaboration_counts = Counter(
        (director, person, role)
        for roles in films
        for director in roles["director"]
        for role, people in roles.items()
        for person in people - {director}
    )
    return [
        (*key, n, n / director_counts[key[0]])
        for key, n in collaboration_counts.items()
        if n >= 2
    ]


@register_expectation(
    "title_term string, n_films bigint, n_full_titles bigint, n_directors bigint, first_page_id bigint"
)
def ambiguous_titles(tables):
    films = catalogue(tables)
    for term, pages in films.postings.get("title", {}).items():
        if len(pages) > 1:
            directors = set().union(
                *(films.roles[page_id]["director"] for page_id in pages)
            )
            yield term, len(pages), len(
                {films.titles[page].lower() for page in pages}
            ), len(directors), min(pages)


@register_expectation(
    "page_id_a bigint, page_id_b bigint, n_shared int, jaccard double"
)
def similar_films(tables):
    return catalogue(tables).similar(0.5)


@register_expectation("page_id_a bigint, page_id_b bigint, jaccard double")
def approx_similar_films(tables):
    return [(a, b, jaccard) for a, b, _, jaccard in catalogue(tables).similar(0.4)]


@register_expectation(
    "person_a string, person_b string, n_films_a bigint, n_films_b bigint"
)
def name_variants(tables):
    films_of = catalogue(tables).films_of
    people = sorted(films_of)
    for i, a in enumerate(people):
        yield from (
            (a, b, len(films_of[a]), len(films_of[b]))
            for b in filter_by_edit_distance(a, people[i + 1 :], 1)
        )


@register_expectation("person string, component string, n_people bigint")
def collaboration_components(tables):
    films, visited = catalogue(tables), set()
    for root in sorted(films.films_of):
        if root not in visited:
            members = films.distances(root)
            visited.update(members)
            yield from ((person, root, len(members)) for person in members)


@register_expectation("person string, distance int")
def collaboration_distance(tables):
    films = catalogue(tables)
    for _, source, _ in top_k_by_count(
        {person: len(pages) for person, pages in films.films_of.items()}, 1
    ):
        distances = films.distances(source)
        yield from ((person, distances.get(person)) for person in films.films_of)


@register_expectation("page_id bigint, n_people int, score double")
def credit_graph_pagerank(tables):
    films = catalogue(tables)
    adjacency = {
        node: neighbours
        for node, neighbours in (films.people | films.films_of).items()
        if neighbours
    }
    ranks = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(20):
        ranks = {
            node: 0.15 / len(adjacency)
            + 0.85 * sum(ranks[other] / len(adjacency[other]) for other in neighbours)
            for node, neighbours in adjacency.items()
        }
    return [
        (page_id, len(people), ranks[page_id])
        for page_id, people in films.people.items()
        if people
    ]
