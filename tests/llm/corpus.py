"""Synthetic documents for tests."""

import random

from linepulse.storage.scratch import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ung ich ber keit ß ü ge tz ach pf".split(),
    "ru": "ст но то на ен ов ни ра во ко ж ы".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id node row nth digest version score predicted label turn bytes lines starts kept keep_id "
    "epoch total quota block facts origin weight tokens ids words spans seen copies count vector"
).split()


def generate_prose(seed, num_words=60, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'x' AS `{name}`" for name in (*CLASHING_COLUMNS, "a.b"))
    )


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding the clashing columns."""
    df = create_local_df(spark, [(*row, None, None)[:4] for row in rows], SCHEMA)
    return with_clashing_columns(df.repartition(partitions))


def edge_case_rows():
    """Return rows with null, blank and very long text, a duplicate row and a null ID."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, generate_prose("long", 60_000)),
        (9005, generate_prose("twice")),
        (9005, generate_prose("twice")),
        (None, generate_prose("nameless")),
    ]
