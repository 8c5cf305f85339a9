"""Small synthetic corpora for the tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from hazecast.runtime import create_small_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "start",
        "count",
        "row",
        "place",
        "words",
        "bitmap",
        "n_lines",
        "kept",
        "root",
        "group",
        "first",
        "bucket",
    ),
    *(
        "note",
        "content",
        "rank",
        "length",
        "offset",
        "toxic",
        "fold",
        "size",
        "score",
        "position",
        "odd.name",
    ),
)
_EDGE_CASE_SCHEMA = (
    "lang string, doc_id long, text string, source string, n_chars long, "
    + ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
)


def make_random_text(
    seed: int, n_words: int, alphabet: str = "abdeghiklmnorstu"
) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace random words in `text`, using a small vocabulary so that different copies can share an edit."""
    rng, words = Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["quux", "zorp"])
    return " ".join(words)


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    records = ({"doc_id": doc_id, "text": text} for doc_id, text in texts.items())
    return create_small_df(spark, records, "doc_id long, text string").repartition(3)


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def get_spans(row: dict) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in row["spans"]]


SHARED_TEXT = make_random_text(1, 60)
FOOTER = "Copyright by nobody. All rights reserved."

# Expected texts from `make_edge_case_documents` after deduplication by id.
EDGE_CASE_TEXTS = {
    -(2**63): f"{SHARED_TEXT}\n{FOOTER}",
    -1: None,
    0: "",
    1: " \t\r\n\x0b\x0c\n",
    2: f"{SHARED_TEXT}\n{FOOTER}",
    3: f"  {FOOTER.upper()}\t\n{make_random_text(2, 40)}\n{FOOTER}",
    4: "ÉCOLE École école straße \U0001f600\x00 İstanbul " * 12,
    5: "one",
    6: "ONE",
    7: "12 345 -- !!!",
    8: "a" * 300_000,
    9: f"{make_random_text(3, 40_000)}\n{SHARED_TEXT}\n" + "la di da\n" * 5_000,
    10: "zz the greater of two texts under one id",
    2**63 - 1: f"{replace_random_words(SHARED_TEXT, 4, 1)}\n{FOOTER}\n{FOOTER}",
}


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a corpus with nulls in every column, empty and huge texts, ties, duplicate rows and ids, and column name conflicts."""
    pairs = [
        *EDGE_CASE_TEXTS.items(),
        (3, EDGE_CASE_TEXTS[3]),
        (3, EDGE_CASE_TEXTS[3]),
        (10, SHARED_TEXT),
        (10, None),
        (None, SHARED_TEXT),
    ]
    extras = {
        "lang": "en",
        "source": "web",
        "n_chars": 7,
        **dict.fromkeys(CONFLICTING_COLUMNS, "extra"),
    }
    records = (
        {"doc_id": doc_id, "text": text, **(extras if doc_id != 5 else {})}
        for doc_id, text in pairs
    )
    return create_small_df(spark, [*records, {}], _EDGE_CASE_SCHEMA).repartition(3)
