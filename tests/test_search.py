"""Tests for single searches, the query language and their consistency with batch search."""

import random

import pytest
from creditroll.operators.query_language import QuerySyntaxError, parse_search
from tests.brute_force.catalogue import catalogue
from tests.brute_force.searches import score_clause, combine
from tests.support import films_of, create_df

CORPUS = [
    ("Red Moon (1979 film)", "director=Ada Archer|producer=Clara Castro"),
    ("Red Moon", "director=Boris Brandt|producer=Clara Castro, Dmitri Dunn"),
    ("Red Moons", "director=Ada Archer"),
    ("Blue Sun?", "director=Elena Engel|producer=Dmitri Dunn"),
]

# Expected hits for title searches over CORPUS, in rank order. Scores are derived from the BM25 formula.
WORKED_EXAMPLES = {
    "Red Moon": {1: 0.315067, 2: 0.315067},
    "moon": {},
    "director:boris brandt": {2: 0.547260},
    'producer:"clara castro"': {1: 0.237977, 2: 0.177360},
    "red*": {1: 1, 2: 1, 3: 1},
    "red m??n": {1: 1, 2: 1},
    r"*\?": {4: 1},
    r"blue sun\?^2": {4: 1.094521},
    "/.*s/": {3: 1},
    "[a TO c]": {4: 1},
    "{red moon TO *]": {3: 1},
    "red mono~1": {1: 0.875, 2: 0.875},
    "red moon AND director:ada archer": {1: 0.630134},
    '"red moon" director:"ada archer"': {1: 0.630134, 2: 0.315067, 3: 0.315067},
    "+*:* -director:ada archer": {2: 1, 4: 1},
    "NOT director:ada archer": {},
    "director:(ada* OR (bo* AND NOT producer:dm*) OR elena*^0.5)^2": {1: 2, 3: 2, 4: 1},
}
UNPARSEABLE_QUERIES = [
    "",
    "red AND",
    '"red',
    "(red",
    "red)",
    "()",
    "OR red",
    "[a c]",
    "red^",
    "title:",
    "red\\",
    "(" * 999,
]


def make_requests_df(spark, texts):
    rows = [(request_id, "title", text) for request_id, text in enumerate(texts)]
    return create_df(spark, "request_id bigint, field string, query_text string", rows)


@pytest.mark.parametrize("text", UNPARSEABLE_QUERIES, ids=lambda text: text[:10])
def test_invalid_query_raises_syntax_error(text):
    with pytest.raises(QuerySyntaxError):
        parse_search(text, "title")


@pytest.mark.parametrize(
    "text",
    ["Salt & Iron: Part 2", "Anne-Marie O'Neil", "NOTES AND/OR ORDERS", "Sun - Moon"],
)
def test_punctuation_inside_value_is_parsed_literally(text):
    assert [
        (clause["kind"], clause["value"]) for clause in parse_search(text, "title")
    ] == [("term", text)]


CLAUSES = {
    'director:"Orvel Tandrisk"': {
        "field": "director",
        "kind": "term",
        "value": "Orvel Tandrisk",
    },
    'director:"al"': {"field": "director", "kind": "term", "value": "al"},
    'movie_cast:"bo"': {"field": "movie_cast", "kind": "term", "value": "bo"},
    'title:"who?"': {"field": "title", "kind": "term", "value": "who?"},
    "title:red*": {"field": "title", "kind": "prefix", "value": "red"},
    "producer:ada archer~1": {
        "field": "producer",
        "kind": "fuzzy",
        "value": "ada archer",
        "max_edits": 1,
    },
    "*:*": {"kind": "all"},
}


def generate_random_search(rng, films, depth):
    """Return a random nested query string and the expected score of each matching film."""
    if depth == 0:
        text = rng.choice(list(CLAUSES))
        return text, score_clause(films, CLAUSES[text])
    operators = rng.choices(["", "", "+", "-"], k=rng.randint(1, 3))
    texts, scores = zip(
        *(generate_random_search(rng, films, rng.randrange(depth)) for _ in operators),
        strict=True,
    )
    combined_scores = combine(
        list(
            zip(map({"+": "must", "-": "must_not"}.get, operators), scores, strict=True)
        )
    )
    boost = rng.choice([1, 2, 0.5])
    operands = " ".join(
        operator + text for operator, text in zip(operators, texts, strict=True)
    )
    return f"({operands})^{boost}", {
        page_id: boost * score for page_id, score in combined_scores.items()
    }


N_FILMS = 3_000


def make_title(page_id):
    return f"{page_id * 7 % N_FILMS:04d}"
