"""Tests for wikitext extraction on individual pages. All pages, including malformed ones, are synthetic."""

import timeit
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditroll.functions import cast, infobox, wikitext
from creditroll.operators import films, infoboxes, pages
from creditroll.operators.cast import extract_cast_mentions, extract_cast_section
from tests.brute_force import markup
from tests.odd_tables import MARKUP_FRAGMENTS, NAMES
from tests.support import assert_rows_equal, create_df, collect_rows


def make_pages_df(spark, *texts):
    rows = [(page_id, "Red Moon", text) for page_id, text in enumerate(texts)]
    return create_df(spark, "page_id bigint, title string, text string", rows)


@pytest.mark.parametrize(
    ("text", "credits"),
    [
        (
            "{{Infobox film|director=Ada|music=[[Hugo (composer)|Hugo]]}}",
            "director Ada, music Hugo",
        ),
        (
            "{{Infobox film\n| producer = {{Plainlist|\n* Ada\n* Boris}}\n}}",
            "producer Ada, producer Boris",
        ),
        (
            "{{Infobox film\n| writer = [[Ada]]<br />[[Boris]]\n}}",
            "writer Ada, writer Boris",
        ),
        (
            "{{Infobox film| based_on = {{based on|x|writer=Ada}}| storyboard = Ada| story =}}",
            "",
        ),
        ("{{Infobox film awards\n| director = Ada\n}}", ""),
        (
            "{{ infobox  Film\n| Director = Zoé<ref>{{cite|a=b}}</ref>\n\n|music=Hugo}}",
            "director Zoé, music Hugo",
        ),
        (
            "{{Infobox film|director=Ada}}\n{{Infobox film|director=Boris}}",
            "director Ada",
        ),
        (
            "{{Infobox film|story=Ada|story={{ubl|Ada{{efn|{{ubl|x}}}}|Boris}}}}",
            "story Ada, story Ada, story Boris",
        ),
        ("{{Infobox film|director=[[Ada|music=Hugo}}", "director [[Ada, music Hugo"),
    ],
)
def test_extract_credits(spark, text, credits):
    result_df = infoboxes.extract_credits(
        pages.filter_by_infobox(make_pages_df(spark, text))
    )
    assert (
        ", ".join(
            f"{role} {name}" for _, role, _, name in sorted(collect_rows(result_df))
        )
        == credits
    )


def test_extract_credits_with_custom_template_and_keys(spark):
    pages_df = make_pages_df(
        spark,
        "{{Infobox book|author=[[Ada Archer]]}}",
        "{{Infobox film|author=Boris Brandt}}",
    )
    result_df = infoboxes.extract_credits(
        pages.filter_by_infobox(pages_df, "book"), ["author"], "book"
    )
    assert_rows_equal(result_df, [(0, "author", 0, "Ada Archer")])


@pytest.mark.parametrize(
    ("bullet", "mention", "listed"),
    [
        (
            "[[Ada Archer]] as Boris Brandt, a pilot",
            "Ada Archer/Boris Brandt",
            "Ada Archer/Boris Brandt",
        ),
        (
            "Mary Ada Archer as Doctor Boris Brandt",
            "Ada Archer/Doctor Boris",
            "Mary Ada Archer/Doctor",
        ),
        ("Zoé Núñez as Émile Brandt", "", "Zoé Núñez/Émile"),
        ("Ada Archer as the cook", "", ""),
        (
            "Ada Archer as Old Man of the Far Hills, a hermit",
            "Ada Archer/Old Man",
            "Ada Archer/Old Man",
        ),
        (
            "deAda Archer as Boris Brandt2",
            "Ada Archer/Boris Brandt",
            "deAda Archer/Boris",
        ),
    ],
)
def test_cast_extraction_methods(spark, bullet, mention, listed):
    page_df = make_pages_df(
        spark, f"== cast ==\n* {bullet}\n== notes ==\n* seen as Proof, once"
    )
    assert (
        "".join(
            "/".join(row[2:]) for row in collect_rows(extract_cast_mentions(page_df))
        )
        == mention
    )
    assert (
        "".join(
            "/".join(row[2:]) for row in collect_rows(extract_cast_section(page_df))
        )
        == listed
    )


def test_parse_films_extracts_cast_from_section(spark):
    parsed_df = films.parse_films(
        make_pages_df(spark, "{{Infobox film}}\n== Cast ==\n* Zoé as Cook"),
        cast_from="section",
    )
    assert_rows_equal(
        films.format_list_columns(parsed_df).select("movie_cast"), [("Zoé as Cook",)]
    )


def test_mention_context_includes_adjacent_mentions(spark):
    page_df = make_pages_df(spark, "a b c d e f: A B as C D, E F as G H; g h i j k l")
    result_df = page_df.selectExpr(
        f"inline({cast.extract_mentions_with_context('text', 5)})"
    )
    assert collect_rows(result_df) == [
        ("b c d e f", "A B as C D", "E F as G H"),
        ("A B as C D", "E F as G H", "g h i j k"),
    ]


def test_prose_keeps_unclosed_templates(spark):
    page_df = make_pages_df(spark, "a{{b|{{c}}}}d<!-- e -->{{f {{g}}h")
    assert collect_rows(page_df.selectExpr(wikitext.prose("text"))) == [("ad{{f h",)]


@pytest.mark.parametrize("rule", [wikitext.prose, infobox.infobox_entries])
def test_template_parsing_scales_linearly_with_page_size(spark, rule):
    def measure_runtime(n_templates):
        fragment = "word " * 10 + "{{a|{{b}}}}"
        page_df = spark.range(1).selectExpr(
            f"repeat('{fragment}', int(id) + {n_templates}) AS text"
        )
        return min(
            timeit.repeat(
                lambda: page_df.selectExpr(f"hash({rule('text')})").collect(),
                number=1,
                repeat=3,
            )
        )

    assert measure_runtime(40_000) < 20 * measure_runtime(4_000)


@pytest.mark.parametrize("rule", [wikitext.prose, infobox.infobox_entries])
@pytest.mark.parametrize("ending", ["", "}}"])
def test_nested_and_unclosed_template_parsing_scales_linearly(spark, rule, ending):
    def measure_runtime(depth):
        nested_expr = " || ".join(
            f"repeat('{fragment}', int(id) + {depth})"
            for fragment in ("{{a|some words ", ending)
        )
        page_df = spark.range(1).selectExpr(f"{nested_expr} AS text")
        return min(
            timeit.repeat(
                lambda: page_df.selectExpr(f"hash({rule('text')})").collect(),
                number=1,
                repeat=3,
            )
        )

    assert measure_runtime(40_000) < 20 * measure_runtime(4_000)


def test_prose_matches_braces_in_any_token_order(spark):
    def strip_templates(tokens):
        stack = [""]
        for token in tokens:
            if token == "{{":
                stack.append(token)
            elif token == "}}" and len(stack) > 1:
                stack.pop()
            else:
                stack[-1] += token
        return "".join(stack)

    sequences = [
        tokens
        for size in range(7)
        for tokens in product(["{{", "}}", "~c", "o"], repeat=size)
    ]
    result_df = make_pages_df(spark, None, *map("".join, sequences)).selectExpr(
        "page_id", wikitext.prose("text")
    )
    assert_rows_equal(result_df, enumerate([None, *map(strip_templates, sequences)]))


def test_prose_removes_only_templates_from_long_text(spark):
    text = "".join(f"{i} {{{{a|{{{{b}}}}}}}}" for i in range(5_000))
    page_df = make_pages_df(spark, text + "{{" + text + "}}{{" + text)
    assert page_df.selectExpr(wikitext.prose("text")).first()[0] == "{{".join(
        [text.replace("{{a|{{b}}}}", "")] * 2
    )


@pytest.mark.parametrize(
    "filler",
    ["A", "Ab", "x {{a}} ", "[[", "{{", "<ref>", "<ref ", "\n* a", "|a=b", " "],
)
def test_parses_large_pages_without_truncation(spark, filler):
    text = (
        filler * 200_000
        + "{{Infobox film|director=Ada Archer}} Ada Archer as Boris Brandt"
    )
    packed_df = films.pack_films(films.parse_films(make_pages_df(spark, text)))
    assert packed_df.first().text.startswith("director=Ada Archer|producer=|")
    assert packed_df.first().text.endswith("|movie cast|Ada Archer as Boris Brandt")


def test_current_and_legacy_formats_unpack_to_same_crew(spark):
    current_record = "director=Ada|producer=Boris, Clara|screenplay=|editing=|movie cast|Ada Lund as Hugo Hale"
    legacy_record = "[director=Ada (x)|Ada|producer=Boris, Clara, |screenplay=|editing=|, |movie cast|Ada Lund as Hugo Hale]"
    first, second = collect_rows(
        films.unpack_films(make_pages_df(spark, current_record, legacy_record)).drop(
            "page_id"
        )
    )
    assert first == second
    assert first[1:3] == (["Ada"], ["Boris", "Clara"])


RANDOM_MARKUP = st.lists(st.sampled_from(MARKUP_FRAGMENTS + NAMES), max_size=40).map(
    "".join
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(RANDOM_MARKUP, RANDOM_MARKUP), min_size=20, max_size=20))
def test_parsing_random_markup_matches_reference_parser(spark, markup_pairs):
    texts = [
        "{{Infobox film|story=" + inside + "}}" + outside
        for inside, outside in markup_pairs
    ]
    texts += ["<br>" * 200 + text for text in texts]
    packed_df = films.pack_films(films.parse_films(make_pages_df(spark, *texts))).drop(
        "title"
    )
    assert_rows_equal(packed_df, enumerate(map(markup.pack, texts)))
