"""Tests for the credit graph and name disambiguation on small synthetic catalogues."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from creditroll.operators.graph import collaboration_distance, credit_graph_pagerank
from creditroll.operators.namesakes import separate_namesakes, teams
from creditroll.operators.similarity import similar_films
from creditroll.plans.sizing import ROWS_PER_TASK_SETTING
from creditroll.queries import people
from tests.brute_force.catalogue import Catalogue, person_filmography
from tests.support import assert_rows_equal, films_of, create_df, collect_rows


def test_distance_traverses_long_path_with_many_unreachable_nodes(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "2000")
    texts = [f"music=P{n}, P{n + 1}" for n in range(900)] + [
        f"music=Hermit {n}" for n in range(3_000)
    ]
    result_df = collaboration_distance(
        films_of(session, [("Film", text) for text in texts]), source="P0"
    )
    assert_rows_equal(
        result_df,
        [(f"p{n}", n) for n in range(901)]
        + [(f"hermit {n}", None) for n in range(3_000)],
    )


def test_distance_uses_shortest_path_in_graph_with_cycles(cluster_like):
    def make_path(*nodes):
        return [f"music={src}, {dst}" for src, dst in pairwise(nodes)]

    texts = (
        make_path("s", *"abcdefg", "t")
        + make_path("s", "x", "t")
        + make_path("t", *"ijklm", "t")
        + make_path(*"pqrp")
    )
    result_df = collaboration_distance(
        films_of(cluster_like, [("Film", text) for text in texts]), source="s"
    )
    expected = zip(
        "sxtabcdefgijklmpqr",
        [0, 1, 2, 1, 2, 3, 4, 5, 4, 3, 3, 4, 5, 4, 3, None, None, None],
        strict=True,
    )
    assert_rows_equal(result_df, expected)


def test_pagerank_rejects_odd_iteration_count(spark):
    with pytest.raises(ValueError, match="even"):
        credit_graph_pagerank(films_of(spark, []), iterations=3)


@pytest.mark.parametrize("threshold", [0.3, 0.4, 0.5, 1.0])
def test_similar_films_finds_all_pairs_with_skewed_credits(spark, threshold):
    rng = random.Random(2)
    crews = [
        {int(rng.paretovariate(0.6)) for _ in range(rng.randint(2, 14))}
        for _ in range(400)
    ]
    records = [
        ("Film", "story=" + ", ".join(f"P{person}" for person in crew))
        for crew in crews
    ]
    expected = Catalogue(
        (str(page_id), *record) for page_id, record in enumerate(records, 1)
    ).similar(threshold)
    assert expected
    assert_rows_equal(similar_films(films_of(spark, records), threshold), expected)


def test_splits_namesakes_and_merges_misspellings(spark):
    texts = [
        *["director=Nina North|music=Sam Stone"] * 4,
        *["director=Sofia South|music=Sam Stone"] * 3,
        "director=Nina North|music=Sam Stnoe",
        "director=Walter West|music=Sam Stone",
        "director=Erik East|movie cast|Sam Stone as Cook",
        "director=Ulla Under|music=Pam Stone",
        "director=Otto Over|movie cast|Pam Stone as Pilot",
    ]
    result_df = separate_namesakes(
        films_of(spark, [("Film", text) for text in texts])
    ).filter("name LIKE '%am st%'")
    assert dict(collect_rows(result_df.select("page_id", "person_id"))) == {
        **dict.fromkeys([1, 2, 3, 4, 8, 9, 10], "sam stone#1"),
        **dict.fromkeys([5, 6, 7], "sam stone#5"),
        **dict.fromkeys([11, 12], "pam stone#11"),
    }


def test_shared_cast_resolves_two_roles_to_one_person(spark):
    texts = [
        f"{role}=Sam Stone|movie cast|Al as A; Bo as B; Cy as C"
        for role in ("director", "producer")
    ] * 3
    result_df = separate_namesakes(
        films_of(spark, [("Film", text) for text in texts])
    ).filter("name = 'sam stone'")
    assert_rows_equal(result_df.select("person_id"), [("sam stone#1",)] * 6)


def test_disambiguates_namesakes_with_high_precision_and_recall(spark):
    """Use 30 disjoint communities of 15 collaborators, each sharing one name with the next community."""
    rng = random.Random(4)
    names = ["".join(rng.choices("abcdefghijklmnop", k=10)) for _ in range(14 * 30 + 1)]
    communities = [i % 30 for i in range(600)]
    casts = [
        rng.sample(names[14 * community : 14 * community + 15], 6)
        for community in communities
    ]
    records = [
        ("Film", "|movie cast|" + "; ".join(f"{name} as Cook" for name in cast))
        for cast in casts
    ]
    credits_by_name = defaultdict(list)
    for page_id, name, *_, person_id in collect_rows(
        separate_namesakes(films_of(spark, records))
    ):
        credits_by_name[name].append((communities[page_id - 1], person_id))
    pairs = [
        (a[0] != b[0], a[1] != b[1])
        for credits in credits_by_name.values()
        for a, b in combinations(credits, 2)
    ]
    true_positives = pairs.count((True, True))
    assert true_positives >= 0.95 * sum(
        predicted_distinct for _, predicted_distinct in pairs
    )
    assert true_positives >= 0.9 * sum(
        actually_distinct for actually_distinct, _ in pairs
    )


def test_teams_row_count_is_linear_for_large_shared_crew(spark):
    credits_df = spark.range(2_000).selectExpr(
        "id AS credit", "id % 2 AS page_id", "md5(string(id div 2)) AS person"
    )
    assert 2_000 < teams(credits_df).count() <= 2_000 * 4


def test_teams_row_count_is_linear_for_large_crew_with_different_films(spark):
    credits_df = spark.range(2_000).selectExpr(
        "id AS credit", "id % 2 * id AS page_id", "md5(string(id div 2)) AS person"
    )
    assert teams(credits_df).count() <= 2_000


def test_teams_avoids_pairwise_rows_for_frequent_collaborators(spark):
    rng = random.Random(6)
    rows = [
        (film, f"{person:03}" * 3)
        for film in range(200)
        for person in rng.sample(range(40), 20)
    ]
    credits_df = create_df(
        spark,
        "credit bigint, page_id bigint, person string",
        [(n, *row) for n, row in enumerate(rows)],
    )
    members = collect_rows(teams(credits_df))
    assert sorted(credit for credit, _ in members) == list(range(len(rows)))
    assert (
        len({team for _, team in members})
        == len({(rows[credit][1], team) for credit, team in members})
        == 40
    )


def test_recurring_collaborators_are_not_split_across_disjoint_casts(spark):
    casts = [
        "; ".join(f"{letter * 5} as Cook" for letter in letters)
        for letters in ("ABCDEFGH", "IJKLMNOP")
    ]
    records = [
        ("Film", f"director=Nina North|producer=Sam Stone|movie cast|{cast}")
        for cast in casts * 3
    ]
    result_df = separate_namesakes(films_of(spark, records)).filter(
        "name IN ('nina north', 'sam stone')"
    )
    assert_rows_equal(
        result_df.select("person_id"), [("nina north#1",), ("sam stone#1",)] * 6
    )


def test_teams_connected_components_match_all_pairs_comparison(cluster_like):
    def find_connected_components(edges):
        components = {}
        for a, b in edges:
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components.update(dict.fromkeys(merged, merged))
        return set(components.values())

    # The names and their misspellings are synthetic.
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdefghijklmnop", k=10)) for _ in range(900)]
    crews = [
        set(rng.sample(names[20:], size)) for size in [3, 5, 12, 25] * 20 + [150, 200]
    ]
    for crew in rng.sample(crews, 3):
        crew.update(names[5:20])
    canonical_names = {name + "x": name for name in names[:5]}
    for person, n_films in [
        *((name, 25) for name in names[:5]),
        *zip(canonical_names, [1, 1, 2, 3, 4], strict=True),
    ]:
        for crew in rng.sample(crews, n_films):
            crew.add(person)
    credits = list(
        enumerate(
            (film, person) for film, crew in enumerate(crews) for person in sorted(crew)
        )
    )
    recurring_people = {
        person
        for crew_a, crew_b in combinations(crews, 2)
        for person in crew_a & crew_b
    }
    expected = find_connected_components(
        (a, b)
        for (a, (film_a, person_a)), (b, (film_b, person_b)) in combinations(credits, 2)
        for name in {person_a, canonical_names.get(person_a, person_a)}
        & {person_b, canonical_names.get(person_b, person_b)}
        if (crews[film_a] & crews[film_b] & recurring_people)
        - {person_a, person_b, name}
    )
    credits_df = create_df(
        cluster_like,
        "credit bigint, page_id bigint, person string",
        [(n, *row) for n, row in credits],
    )
    members = collect_rows(teams(credits_df).groupBy("team").agg({"b": "collect_set"}))
    assert (
        find_connected_components(
            pair for _, team in members for pair in pairwise(team)
        )
        == expected
    )


def test_each_credit_resolves_to_exactly_one_person(spark, odd):
    result_df = people.separate_namesakes(spark, odd.folder).filter(
        "startswith(person_id, person || '#')"
    )
    expected = [
        (page_id, person, roles)
        for person, page_id, _, roles, _ in person_filmography(odd)
    ]
    assert_rows_equal(result_df.select("page_id", "name", "roles"), expected)
