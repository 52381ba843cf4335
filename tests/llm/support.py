"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
from pyspark.sql.functions import lit

from tests.support import assert_rows, frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally, plus names that require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "copy",
    "decision",
    "position",
    "position_range",
    "range",
    "run",
    "place",
    "content",
    "data",
    "offset",
    "size",
    "start",
    "shard",
    "slot",
    "fingerprint",
    "component",
    "score",
    "label",
    "norm",
    "block",
    "name",
    "host",
    "part",
    "layout",
    "token_ids",
    "salt",
    "_route",
    "c0",
    "a.b",
    "back`tick",
)


def generate_text(seed, num_words):
    """Generate text from random pseudo-words. Texts with different seeds share no long passages."""
    rng = random.Random(seed)
    syllables = ["ba", "ke", "li", "mo", "nu", "ré", "st", "th", "ion", "ß", "We"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return rows covering null, empty, blank and very long text, duplicate rows, and null, negative and reused IDs."""
    return [
        (-1, None, "a"),
        (-2, "", None),
        (-3, " \t\r\n\x0b\x0c", "a"),
        (-4, generate_text(-4, 30_000), "b"),
        (-5, generate_text(1005, 120), None),
        (-5, generate_text(1005, 120), None),
        (-6, generate_text(1006, 90), "a"),
        (-6, generate_text(1007, 90), "a"),
        (None, generate_text(1008, 90), ""),
        (None, None, None),
        (2**62, "É\u00a0😀 \x00 one", "é"),
    ]


def documents(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text, source) rows and add the conflicting columns."""
    return with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows).repartition(3))


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def with_extra_values(rows):
    """Extend each row with the values of the extra columns that `documents` adds."""
    return [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]


def assert_matches_corpus_sql(actual_df, sql, data_dir):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "conversations"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    cursor = connection.execute(sql)
    assert actual_df.columns == [name for name, *_ in cursor.description]
    assert_rows(actual_df, cursor.fetchall())
