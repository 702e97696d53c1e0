"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import random
import re
import string

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "_row",
    "ROW_",
    "_cut",
    "_digest",
    "key",
    "uses",
    "node",
    "bucket",
    "origin",
    "group",
    "count",
    "a.b",
)

_SYLLABLES = (
    "ba co de fi gu ha jo ka le mi no pu ra se ti vo wa ing tion er est an".split()
)
_STOP_WORDS = "the of and a to in is that it with".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def prose(seed, length):
    """Generate `length` words of deterministic synthetic text. Different seeds produce unrelated texts."""
    rng = random.Random(seed)

    def generate_word():
        stem = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        return stem + rng.choices(["", ",", "."], [20, 1, 2])[0]

    return " ".join(generate_word() for _ in range(length))


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a multi-partition DataFrame from tuples, filling omitted trailing values with nulls."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df, *extra_columns):
    for name in (*CONFLICTING_COLUMNS, *extra_columns):
        df = df.selectExpr("*", f"'mine' AS `{name}`")
    return df


def collect_records(df):
    return df.toArrow().to_pylist()


def assert_conflicting_columns_preserved(results):
    assert results and all(
        row[name] == "mine" for row in results for name in CONFLICTING_COLUMNS
    )


def make_edge_case_documents():
    """Return rows covering nulls in every column, blank, non-ASCII and very long texts, and duplicate rows and IDs."""
    return [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \t\r\n\x0b\x0c", "en", "web"),
        (4, "one", "en", None),
        (5, "Two WORDS", "en", "books"),
        (
            6,
            "ÉCOLE école\u00a0x 😀 漢字\x00 İ \u2028 " + "ß" * 700 + " end\n",
            "fr",
            "books",
        ),
        (7, prose("long", 30_000), "en", "web"),
        (8, prose("twice", 80), "en", "web"),
        (8, prose("twice", 80), "en", "web"),
        (9, prose("first of one id", 60), "en", "books"),
        (9, prose("second of one id", 70), "en", "books"),
        (None, prose("no id", 90), None, "web"),
        (None, None, None, None),
        (-(2**63), prose("least id", 50), "en", "web"),
    ]
