"""Tests for recovering cast lists with missing delimiters. Malformed records are synthetic or derived from valid ones."""

from creditroll.operators.repairs import recover_glued_casts
from tests.brute_force.catalogue import catalogue
from tests.support import assert_rows_equal, create_df, collect_rows

SCHEMA = "page_id bigint, text string"


def test_known_names_resolve_ambiguous_capitalization(spark):
    texts = [
        "director=DeShawn Day|music=Cher",
        "[null, |movie cast|Ada Lund as CookDeShawn Day as Agent XCher as Old McCoyIan McKay as Hugo O'Hale]",
        "[|movie cast|Ada Lund as cooknobody as Pilot",
        "[|movie cast|no entry]",
        "[",
    ]
    assert_rows_equal(
        recover_glued_casts(create_df(spark, SCHEMA, enumerate(texts))),
        [
            (1, 0, "Ada Lund", "Cook", True),
            (1, 1, "DeShawn Day", "Agent X", True),
            (1, 2, "Cher", "Old McCoy", True),
            (1, 3, "Ian McKay", "Hugo O'Hale", False),
            (2, 0, "Ada Lund", "cooknobody", True),
        ],
    )


def test_recovers_held_out_casts_with_high_precision_and_recall(cluster_like, sample):
    films = catalogue(sample)
    texts = []
    expected = set()
    for page_id, (_, text) in films.records.items():
        if not text.startswith("["):
            cast = films.credits[page_id]["cast"] if page_id % 5 == 0 else []
            texts.append(
                (
                    page_id,
                    (
                        f"[|movie cast|{''.join(map(' as '.join, cast))}]"
                        if cast
                        else text
                    ),
                )
            )
            expected.update((page_id, pos, *member) for pos, member in enumerate(cast))
    actual = {
        row[:-1]
        for row in collect_rows(
            recover_glued_casts(create_df(cluster_like, SCHEMA, texts))
        )
    }
    assert len(actual & expected) >= 0.99 * max(len(actual), len(expected))
