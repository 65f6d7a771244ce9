"""Small test corpora with edge-case rows. All texts are synthetic."""

import random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "word",
        "bits",
        "possible",
        "digest",
        "count",
        "rank",
        "node",
        "group",
        "length",
        "label",
        "part",
    ),
    *(
        "kept",
        "score",
        "predicted",
        "raw",
        "cell",
        "probability",
        "decoded",
        "token_ids",
        "keys",
        "_salt",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Éa ÉA éa İ ǅ ΣΑΣ e\u0301 \u0301e",
    "it's we'LL they'd 'tis . , ...wait!?; a.b,c 3.14 1,000",
    "  two  spaces \n\n newlines\n \tand tabs \n",
    "no\u00a0break\u00a0 wide\u3000 thin\u2009\nnext\u0085 line\u2028 \u205f \u1680 \x1c \x00 end",
    "日本語のテキスト、句読点。 한국어 مرحبا 🎬🎞️ \U00011db0\u088f",
    "a <|endoftext|> b<|endoftext|><|endoftext|>\n<|startoftext|>c <|endoftext",
    "a" * 1_001 + " " + "=" * 500 + " " * 300 + "x",
]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = "ta re on li mu sa ke do vi é".split()
    return [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int) -> str:
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for word in generate_words(rng, n_words)
    ).strip()


def generate_mixed_texts(n_texts: int = 60) -> list[str | None]:
    """Return the edge-case texts, ``n_texts`` regular texts, a very long text and a very long word."""
    rng = random.Random(1)
    regular_texts = [generate_prose(rng, rng.randint(1, 200)) for _ in range(n_texts)]
    return [
        *EDGE_CASE_TEXTS,
        *regular_texts,
        generate_prose(rng, 200_000),
        "".join(generate_words(rng, 3_000)),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("own").alias(name) for name in COLLIDING_COLUMN_NAMES))


def documents(spark: SparkSession, rows: object) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, adding columns that collide with operator columns."""
    return with_colliding_columns(
        create_df(spark, "doc_id bigint, text string", rows).repartition(
            3, "doc_id", "text"
        )
    )
