"""Small test tables that combine hand-written edge cases with seeded, randomly generated markup.

All titles, names and corrupted files are synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP = pa.timestamp("us", "UTC")
LONG = pa.int64()
TEXT = pa.string()
FLAG = pa.bool_()
COLUMNS = {
    "wiki_pages": {
        "id": LONG,
        "title": TEXT,
        "revision": pa.list_(pa.struct({"timestamp": TIMESTAMP, "text": TEXT})),
    },
    "page_edits": {
        "rev_id": LONG,
        "page_id": LONG,
        "edited_at": TIMESTAMP,
        "deleted": FLAG,
        "title": TEXT,
        "text": TEXT,
    },
    "dump_files": {"file_id": LONG, "file_name": TEXT, "xml": TEXT},
    "packed_films": {"id": TEXT, "title": TEXT, "text": TEXT},
    "report_files": {"file_id": LONG, "report": TEXT, "offsets": TEXT},
    "title_requests": {"request_id": LONG, "title": TEXT},
    "search_requests": {
        "request_id": LONG,
        "session_id": LONG,
        "asked_at": TIMESTAMP,
        "menu_option": TEXT,
        "query_text": TEXT,
    },
    "search_clauses": {
        "clause_id": LONG,
        "query_id": LONG,
        "field": TEXT,
        "kind": TEXT,
        "value": TEXT,
        "value_to": TEXT,
        "include_lo": FLAG,
        "include_hi": FLAG,
        "max_edits": pa.int32(),
        "occur": TEXT,
        "boost": pa.float64(),
    },
}


def _split_choices(text: str) -> list[str]:
    return text.split("¦")


SKEWED_NAME = "Orvel Tandrisk"
NAMES = _split_choices(
    "Ada Archer¦ADA ARCHER¦Ada Acrher¦Ada Arche¦Boris Brandt¦Boris Brand¦Zoé Núñez¦Zoé Núñez¦Clara Castro¦"
    "Dmitri Dunn¦Дмитрий Дун¦Al¦Bo¦A¦Lo 🌙¦Lo 🌞¦Hugo Hale¦Irene Ivers¦Jonas Joyce¦O'Neil & Co¦a.c"
)
TITLES = _split_choices(
    'Red Moon¦RED MOON¦Red Moon (1979 film)¦Red Moons¦(9) Red Moons¦The "Red" Sun, Part 2¦100% Moon¦a\\b_c\\¦ Padded ¦'
    "Terminator II¦Sun (terminator)¦Луна 🌙¦ΟΔΟΣ¦Who?¦*¦The Moon & the Sun¦#1¦MOVIE NAME: x¦a = b¦null¦1984¦"
)
MARKUP_FRAGMENTS = _split_choices(
    "{{¦}}¦}}¦{¦}¦[[¦]]¦[¦|¦|¦=¦\n¦\r\n¦ ¦\t¦*¦\n* ¦,¦<br>¦<BR />¦<br/ >¦<ref>¦</REF>¦"
    "<ref name=a/>¦~p¦~t¦~¦<references/>¦<!-- x | y -->¦"
    "{{ubl|¦{{ Plainlist |¦{{unbulleted list}}¦{{efn|a=b}}¦|director=¦\n| Producer = ¦|music=¦|name=¦|storyboard=¦"
    "[[Red Moon]]¦[[Ada Archer|Ada]]¦[[Hop_3#Life|x]]¦[[ Loop 1 ]]¦ as ¦ as ¦7¦mcCoy¦Old Man of the Far Hills¦"
    "\n== Cast ==\n¦\n=== cast ==\r\n¦\n===More===\n¦\n== Plot ==\n¦\n==\n¦\n* Ada Archer as ¦Émile"
)
PAGE_TEXTS = [
    "",
    "{{Infoboxfilm}}",
    "{{Infobox film awards|director=Ada Archer}}",
    "<!-- {{Infobox film|director=Ada Archer}}",
    "{{Info<!-- split -->box\nFILM\t|director=Ada Archer}}}",
    "<ref>{{Infobox film|director=Ada Archer}}</ref>",
    "{{Infobox film|director=Ada Archer}}\n{{Infobox film|director=Boris Brandt}}",
    "{{Infobox film|director=Ada Archer " + "x {{a}} " * 2_000,
    "{{Infobox film|story="
    + "{{ubl|Al|" * 60
    + "Bo"
    + "}}" * 60
    + "|music=Hugo Hale}}",
    "{{Infobox film|director=Ada<ref>open|music=Al" + "<ref>" * 500 + "<ref />}}",
    "<br>" * 200
    + "{{Infobox film|story=Al<ref/><REF a>x|</ref>|music=Bo<ref>y</REF><ref>z<ref />}}",
    "{{Infobox film}} "
    + "A" * 40_000
    + " Ada Archer as Boris Brandt2Clara Castro as Hugo Hale" * 8,
    "#redirect[[Red Moon]]",
    "#REDIRECT [[ Red_Moons#Plot|label]] {{Infobox film}}",
    "#REDIRECT [[]]",
    "#REDIRECT [[Nowhere]]",
    " #REDIRECT [[Red Moon]]",
]
DATES = _split_choices(
    "{{Film date|1979|5|25}}¦on {{ film DATE | 2000 | 02 | 29 |Cannes}}¦{{Film date|1900|2|29}}¦{{Film date|1979|5}}¦"
    "{{Film date|df=y|1979|5|25}}¦{{Film date|1979}}{{Film date|1980|1|1}}¦{{Film date|99999999999|1|1}}¦25 May 1979¦"
    "{{Film date|1979|5|2x}}¦{{Film date|987|13|1}}¦{{Film date|987|12|1}}¦"
)
AMOUNTS = _split_choices(
    "117 minutes¦c. 1,200&nbsp; MIN¦95.5 min¦2 h 5 min¦99999999999 min¦$1.25&nbsp;Million¦£3 billion¦12,345,678¦1,23¦"
    f"5-7 million¦١٢ min¦{'9' * 400}¦"
)
FACT_TEXTS = [
    f"{{{{Infobox film|released={DATES[n % len(DATES)]}|Runtime={amount}|budget={amount}|budget=1"
    f"|country={'{{ubl|[[France]]|Peru|France}}' * (n % 2)}|studio=A<br>B}}}}"
    for n, amount in enumerate(AMOUNTS)
]
MISSPELLED_QUERIES = _split_choices(
    "red moon ¦cut\r¦Late¦Gone¦sun¦Red Mono¦crimson mon¦who"
)
RAW_QUERIES = _split_choices(
    '¦ ¦"¦""¦*:*¦title:*:*¦red*¦*moon¦r?d m*n*¦/red.*/¦/[a-/¦/a.c|al/¦/¦//¦'
    "[a TO c]¦[ TO ]¦[ada TO ada b TO c]¦red mono~1¦"
    'ada acrher~¦al~2¦~¦al~3¦director:ada archer¦movie_cast:"Al"¦director:¦Title:red moon¦moon red¦the¦the, the!¦'
    'orvel tandrsk~¦orvel*¦"red moon" AND director:al¦(al OR bo) NOT title:red*¦lo 🌜¦rd mon'
)


def timestamp_at(minutes: int) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write ``rows`` to a single Parquet file using the schema of ``table``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(COLUMNS[table], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[table])), path)


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all tables to ``folder``. Omitted tables are written with no rows."""
    for table in COLUMNS:
        write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def generate_page_text(rng: random.Random) -> str:
    def generate_markup(fragment_limit: int) -> str:
        return "".join(
            rng.choices(MARKUP_FRAGMENTS + NAMES, k=rng.randrange(fragment_limit))
        )

    infobox_prefix = rng.choice(
        ["{{Infobox film\n|", "{{ infobox Film |", "{{Infobox film|", "{{Infobox book|"]
    )
    director = rng.choice([SKEWED_NAME, "[[Ada Archer]]", "Al<br>Al"])
    return f"{generate_markup(3)}{infobox_prefix}director={director}|writer={generate_markup(25)}}}}}\n==Cast==\n* {generate_markup(40)}"


def _generate_wiki_pages(rng: random.Random) -> list[tuple]:
    pages = [
        (rng.choice(TITLES), text)
        for text in PAGE_TEXTS + [generate_page_text(rng) for _ in range(250)]
    ]
    pages += [
        ("Ada Archer", "A person."),
        ("Hop 0", "#REDIRECT [[Ada Archer]]"),
        ("Self", "#REDIRECT [[Self]]"),
    ]
    pages += [("Crimson Moon", "#REDIRECT [[Moon]]"), ("Moon", "{{Infobox film}}")]
    pages += [(f"Hop {n + 1}", f"#REDIRECT [[Hop {n}]]") for n in range(8)]
    pages += [(f"Loop {n}", f"#REDIRECT [[Loop {(n + 1) % 3}]]") for n in range(5)]
    pages += [(f"Alias {n}", "#REDIRECT [[Hop 1]]") for n in range(40)]
    rows = [
        (
            title,
            [
                (timestamp_at(9), "older"),
                (rng.choice([timestamp_at(0), timestamp_at(5), None]), text),
            ],
        )
        for title, text in pages
    ]
    rows += [
        ("Gone", revisions)
        for revisions in (
            None,
            [],
            [None],
            [(timestamp_at(0), "{{Infobox film}}"), (timestamp_at(5), None)],
        )
    ]
    rows += [(None, [(timestamp_at(5), "{{Infobox film}}")])]
    fact_rows = [("Remake", [(timestamp_at(0), text)]) for text in FACT_TEXTS]
    return [
        (page_id, *row) for page_id, row in enumerate([*reversed(rows), *fact_rows], -2)
    ]


def _generate_page_edits(rng: random.Random) -> list[tuple]:
    texts = [None, "", *(generate_page_text(rng) for _ in range(20))]
    edits = [
        (
            rev_id,
            rng.choice([70, rng.randrange(-2, 4), rng.randrange(280, 350)]),
            timestamp_at(rng.randrange(-3, 8)),
            rng.choice([True, None, False, False, False]),
            rng.choice([None, *TITLES]),
            rng.choice(texts),
        )
        for rev_id in range(200)
    ]
    return rng.sample(edits + edits[::3], k=len(edits + edits[::3]))


def _generate_dump_files(rng: random.Random) -> list[tuple]:
    def generate_page_xml() -> str:
        title = escape(rng.choice(TITLES))
        text = escape(generate_page_text(rng))
        page_id = rng.choice([7, rng.randrange(60), rng.randrange(60)])
        revisions = f'<revision><text>old</text></revision><revision><id>9</id><text bytes="1">{text}</text></revision>'
        return f"<page><title>{title}</title><id>{page_id}</id>{revisions}</page>\n"

    edge_case_pages = _split_choices(
        "<page></page>¦<page>¦</page>¦<page><title>a & b</title></page>¦<page><id>1</id><minor></page>¦"
        "<page><title/><id> 012 </id><pagelanguage>en</pagelanguage>"
        "<revision><text>{{Infobox film}}</text></revision></page>¦"
        "<page><title>&amp;lt; &#xE9;</title><id>n/a</id><revision><text/></revision></page>¦"
        "<page><title>x</title><revision><contributor><id>5</id></contributor>"
        "<text>x</text></revision><revision/></page>¦"
        "<page><title>Whole but open</title><id>3</id><revision><text>{{Infobox film}}</text></revision>"
    )
    dumps = [
        None,
        "",
        "<mediawiki/>",
        "<mediawiki></mediawiki> \n",
        generate_page_xml(),
        f"<mediawiki>{''.join(edge_case_pages)}",
    ]
    for _ in range(12):
        pages = "".join(
            rng.choice(
                [generate_page_xml(), generate_page_xml(), rng.choice(edge_case_pages)]
            )
            for _ in range(12)
        )
        full_dump = (
            f'<?xml version="1.0"?>\n<mediawiki xml:lang="en">{pages}</mediawiki>\n'
        )
        dumps.append(
            rng.choice([full_dump, full_dump[: rng.randrange(len(full_dump))]])
        )
    valid_page_body = "<title>Green Star (film)</title><id>500</id><revision><text>{{Infobox film|music=Al}}</text></revision>"
    dumps.append(f"<mediawiki><page>{valid_page_body}</page></mediawiki>")
    multiline_page_body = valid_page_body.replace(
        "Green Star (film)", "Two\n\nLines"
    ).replace("500", "501")
    dumps.append(
        f"<mediawiki><page\nlang='en'>{multiline_page_body}</page><page><page >{multiline_page_body}</page><page a=b></page><page>"
    )
    return [(file_id, "same-name.xml", xml) for file_id, xml in enumerate(dumps, -1)]


def _generate_packed_films(rng: random.Random) -> list[tuple]:
    fragments = _split_choices('[¦]¦|¦|¦,¦, ¦;¦; ¦ as ¦ as ¦ ¦\t¦\r\n¦\r¦"¦\\')
    fragments += _split_choices(
        "director=¦|director=¦|producer=¦|Music=¦|story=¦|movie cast|"
    )
    texts = [
        "".join(rng.choices(fragments + NAMES, k=rng.randrange(20))) for _ in range(80)
    ]
    for _ in range(160):
        director = rng.choice(
            [SKEWED_NAME, f"{SKEWED_NAME}, {rng.choice(NAMES)}", rng.choice(NAMES)]
        )
        cast = "; ".join(
            f"{name} as Cook" for name in rng.choices(NAMES, k=rng.randrange(7))
        )
        texts.append(
            f"director={director}|producer={rng.choice(NAMES)}|screenplay=|movie cast|{cast}"
        )
    texts += [f"music=Link {n}, Link {n + 1}" for n in range(4)] + [
        "music=Link 0|editing=Al",
        "story=Hermit",
    ]
    rows = [
        (str(page_id), rng.choice(TITLES[:-1]), text)
        for page_id, text in enumerate(texts)
    ]
    rows += [
        (f"0{raw_id}", rng.choice(TITLES), text[: rng.randrange(200)])
        for raw_id, _, text in rows[::4]
    ]
    rows += [
        (raw_id, "Bad id", "director=Al")
        for raw_id in (None, "", "-1", " 1", "1\n", "١", "9" * 19)
    ]
    return rows + [
        ("id", "title", "text"),
        ("900", None, "x"),
        ("901", "x", None),
        ("9" * 18, "Two\r\nlines", " "),
    ]


def _generate_report_files(rng: random.Random) -> list[tuple]:
    def generate_line() -> str:
        credit_line = f"{rng.choice(['director', ' music', 'Director', ''])} = {rng.choice([*NAMES, ' ', 'a = b '])}"
        malformed_line = rng.choice(
            ["MOVIE NAME:", " MOVIE NAME: x", "story =", " ", "\r"]
        )
        return rng.choice(
            [f"MOVIE NAME: {rng.choice(TITLES)}"] * 2
            + [credit_line] * 4
            + ["", malformed_line]
        )

    reports = [None, "", "MOVIE NAME: Cut\r", "\nMOVIE NAME: Late\ndirector = Al"]
    reports += [
        rng.choice(["\n", "\r\n"]).join(generate_line() for _ in range(n_lines))
        for n_lines in (5, 5, 20, 20, 20, 20, 300)
    ]
    reports += ["x\nMOVIE NAME: "]
    offsets = [
        json.dumps({title.lower(): 0 for title in TITLES}),
        '{"cut": 1, "late": 5, "late": 1, "a": "7", "b": 1.0, "c": 1e2, '
        '"d": 99999999999999999999, "e": {"f": 1}, "g": true}',
    ]
    offsets += [None, "", "{}", '{"late": 1', '{"a": 1} x', '[{"a": 1}]']
    offsets += ["{'a': 1}", '{"a": NaN}', "null", '{"a": 1}, null']
    rows = [
        (file_id, report, offsets[(file_id - 1) % 12])
        for file_id, report in enumerate(reports + reports[1:], -1)
    ]
    report_with_bom = "\ufeffMOVIE NAME: Who?\nstory = Al\n\nMOVIE NAME: Луна 🌙\r\nmusic = Bo\r\n\r\nMOVIE NAME: 1984"
    return [
        *rows,
        (
            30,
            report_with_bom,
            json.dumps({"who?": 3, "луна 🌙": 32, "1984": 73, "null": None}),
        ),
    ]


def _generate_search_requests(rng: random.Random) -> list[tuple]:
    requests = [
        (
            request_id,
            rng.choice([1, rng.randrange(60), rng.randrange(60)]),
            timestamp_at(rng.randrange(0, 200, 7)),
            rng.choice(["1", "1", "2", "2", "2", "3", "4", "q", "Q", " 1", None]),
            rng.choice(
                [
                    SKEWED_NAME,
                    f' "{rng.choice(NAMES)}"\t',
                    rng.choice([None, *TITLES]),
                    rng.choice(RAW_QUERIES),
                ]
            ),
        )
        for request_id in range(700)
    ]
    return rng.sample(requests + requests[::4], k=len(requests + requests[::4]))


def _generate_search_clauses(rng: random.Random) -> list[tuple]:
    values_by_kind = {
        "term": [*NAMES, *TITLES, *[SKEWED_NAME] * 10],
        "prefix": _split_choices("¦a¦Ada A¦100%¦red moon¦(¦orvel tandris¦lo 🌙"),
        "wildcard": _split_choices(
            "¦*¦?¦a*¦*R¦a.c¦*\\¦*_*¦1%*¦lo ?¦*a*a*r**¦(9)*¦*da archer¦ada ar?her*¦*ndt*¦?* arche*"
        ),
        "regex": _split_choices(
            r"¦.*¦a.c¦a\.c¦al|bo¦ala?¦alx*¦[a-¦a)(b¦Ada.*¦ada (archer|acrher)¦b(o)|al¦[^ ]{2}¦"
            r"red[ |]moons?¦lo .¦.* bra.{2,3}¦.*x{0}cher¦.*moon+s?¦lo 🌙?.*"
        ),
        "range": _split_choices("¦a¦Ada Archer¦al¦red¦z¦lo 🌙"),
        "fuzzy": _split_choices(
            "¦a¦la¦ADA ARCHRE¦daa archre¦red mono¦ca¦lo 🌜¦rovel tandirsk"
        ),
        "all": [""],
        "phrase": ["red moon"],
    }
    clauses = []
    rare_fields = ["screenplay", "music", "Title", None]
    for clause_id in range(400):
        kind = rng.choice([*values_by_kind, "term", "term", None])
        field = rng.choice(
            ["title", "director", "producer", "movie_cast"] * 3 + rare_fields
        )
        value, value_to = (
            rng.choice([None, *values_by_kind.get(kind, NAMES)]) for _ in range(2)
        )
        include_bounds = rng.choices([None, True, False], k=2)
        max_edits = rng.choice([None, -1, 0, 1, 2, 5])
        boost = rng.choice([None, 1.0, 0.5, 2.0, 0.0, -1.0])
        occur = rng.choice(["must", "must_not", "should", "should", "MUST", None])
        clauses.append(
            (
                clause_id,
                rng.randrange(150),
                field,
                kind,
                value,
                value_to,
                *include_bounds,
                max_edits,
                occur,
                boost,
            )
        )
    return clauses


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows for every table. Each table is skewed, with one hot key in about a third of its rows."""
    rng = random.Random(seed)
    return {
        "wiki_pages": _generate_wiki_pages(rng),
        "page_edits": _generate_page_edits(rng),
        "dump_files": _generate_dump_files(rng),
        "packed_films": _generate_packed_films(rng),
        "report_files": _generate_report_files(rng),
        "title_requests": list(
            enumerate([None, *MISSPELLED_QUERIES, *TITLES, *["red MOON"] * 30])
        ),
        "search_requests": _generate_search_requests(rng),
        "search_clauses": _generate_search_clauses(rng),
    }
