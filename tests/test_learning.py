"""Tests for model labels, train/test splits and accuracy on held-out rows."""

import json
import logging
from collections import Counter, defaultdict

import pytest

from creditroll.learning import casting, classifiers
from creditroll.queries import inputs, models
from creditroll.sources.files import HadoopPath
from creditroll.sources.tables import read_table
from tests.brute_force import pages
from tests.brute_force.catalogue import catalogue
from tests.brute_force.searches import requests
from tests.support import assert_rows_equal, create_df, collect_rows


@pytest.fixture(params=["sample", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def area_under_roc(rows):
    positives, negatives = (
        [row[-1] for row in rows if row[-3] is label and row[-2]]
        for label in (True, False)
    )
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )


def test_classify_film_pages(spark, tables, sample):
    result = classifiers.classify_film_pages(
        inputs.load_complete_pages(spark, tables.folder)
    )
    rows = collect_rows(result.predictions)
    film_ids = {page[0] for page in pages.filter_by_infobox(tables)}
    expected = [
        (page_id, page_id in film_ids, page_id % 5 == 0)
        for page_id, *_ in pages.flatten_pages(tables)
    ]
    assert_rows_equal([row[:-1] for row in rows if 0 <= row[-1] <= 1], expected)
    if tables is sample:
        assert area_under_roc(rows) >= 0.9
        assert result.quality["area_under_roc"] == pytest.approx(
            area_under_roc(rows), abs=0.005
        )


def test_page_classifier_has_no_leakage_from_templates_or_test_labels(spark):
    texts = {
        1: "{{Infobox film}} same",
        2: "{{Infobox book}} same",
        5: "{{Infobox film}} reel",
        10: "plain",
    }
    pages_df = create_df(spark, "page_id bigint, text string", texts.items())
    assert [
        row[-1]
        for row in collect_rows(classifiers.classify_film_pages(pages_df).predictions)
    ] == pytest.approx([0.5] * 4)


def test_classify_cast_mentions(spark, tables, sample):
    rows = collect_rows(
        classifiers.classify_cast_mentions(
            inputs.load_film_pages(spark, tables.folder)
        ).predictions
    )
    cast_by_page = defaultdict(set)
    for page_id, _, actor, _ in pages.extract_cast_section(tables):
        cast_by_page[page_id].add(actor)
    expected = [
        (
            page_id,
            pos,
            actor,
            actor in cast_by_page[page_id] if cast_by_page[page_id] else None,
            page_id % 5 == 0,
        )
        for page_id, pos, actor, _ in pages.extract_cast_mentions(tables)
    ]
    assert_rows_equal([row[:-1] for row in rows if 0 <= row[-1] <= 1], expected)
    if tables is sample:
        assert area_under_roc(rows) >= 0.8


def test_predict_search_field(spark, tables, sample):
    result = classifiers.predict_search_field(
        read_table(spark, tables.folder, "search_requests")
    )
    rows = collect_rows(result.predictions)
    requests_by_id = {
        r["request_id"]: r
        for r in requests(tables)
        if r["status"] == "chosen" and r["query_text"] is not None
    }
    assert_rows_equal(
        [row[:3] for row in rows],
        [
            (key, r["field"], r["session_id"] % 5 == 0)
            for key, r in requests_by_id.items()
        ],
    )
    predictions = {
        (requests_by_id[request_id]["query_text"], predicted)
        for request_id, *_, predicted in rows
    }
    assert len(predictions) == len(dict(predictions))
    assert result.quality["errors"] == sum(
        is_test and label != predicted for _, label, is_test, predicted in rows
    )
    if tables is sample:
        assert (
            result.quality["errors"]
            <= 0.75 * result.quality["errors_of_commonest_field"]
        )


def test_recommend_actors(spark, tables, sample):
    train_actors = defaultdict(set)
    test_actors = defaultdict(set)
    film_counts = Counter()
    for page_id, roles in catalogue(tables).roles.items():
        film_counts.update(roles["cast"] if page_id % 5 else ())
        for director in roles["director"]:
            (train_actors if page_id % 5 else test_actors)[director] |= roles[
                "cast"
            ] | {director}
    actors_by_popularity = sorted(
        film_counts, key=lambda actor: (-film_counts[actor], actor)
    )
    candidates = {
        director: [
            actor
            for actor in actors_by_popularity
            if actor not in train_actors[director]
        ]
        for director in train_actors
    }

    result = casting.recommend_actors(inputs.catalogue(spark, tables.folder))
    recommendations = defaultdict(list)
    for director, rank, actor, _ in sorted(
        collect_rows(result.predictions), key=lambda row: (-row[3], row[1])
    ):
        recommendations[director].append(actor)
        assert rank == len(recommendations[director])
    assert recommendations.keys() <= train_actors.keys()
    for director, actors in candidates.items():
        assert (
            len(recommendations[director])
            == len(set(recommendations[director]) & set(actors))
            == min(10, len(actors))
        )
    assert result.quality == {
        "hits": sum(
            not test_actors[director].isdisjoint(recommendations[director])
            for director in train_actors
        ),
        "hits_by_popularity": sum(
            not test_actors[director].isdisjoint(candidates[director][:10])
            for director in train_actors
        ),
    }
    if tables is sample:
        assert result.quality["hits"] >= 1.5 * result.quality["hits_by_popularity"]


@pytest.mark.parametrize(
    ("query", "figure"),
    [
        (models.classify_film_pages, "area_under_roc"),
        (models.classify_cast_mentions, "area_under_roc"),
        (models.predict_search_field, "errors"),
        (models.recommend_actors, "hits"),
    ],
)
def test_model_query_saves_evaluation_metrics(spark, tiny, caplog, query, figure):
    with caplog.at_level(logging.INFO, models.log.name):
        assert query(spark, tiny.folder).count() > 0
    model, path, metrics = caplog.records[-1].args
    assert json.loads(HadoopPath(spark, path).read_text()) == {
        "model": model,
        **metrics,
    }
    assert metrics[figure] > 0
