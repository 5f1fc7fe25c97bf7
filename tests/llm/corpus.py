"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = "an er in on th re st ou é ün la de mi ko su ba".split()
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row kept size count copy times start digest fingerprint id_hash text_hash _route _text".split()


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Covers nulls in every column, empty and blank texts, a very long text and word, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (901, None, "a"),
    (902, "", None),
    (903, " \t\r\n\x0b\x0c", "b"),
    (904, "One", ""),
    (905, "ÀÉ ΟΣ x\x00y \x1f 漢字 🙂 é It's <|endoftext|> 12", "é"),
    (906, generate_text(60_000, 906), "a"),
    (907, "w" * 20_000, "b"),
    (908, generate_text(90, 908), None),
    (908, generate_text(90, 908), None),
    (908, generate_text(70, 909), "a"),
    (None, generate_text(80, 910), "b"),
    (-5, generate_text(30, 911), "B"),
]


def make_document_rows(texts, source="a") -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def documents(spark, rows):
    """Create a documents DataFrame with extra columns whose names collide with internal ones."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
    )


def make_pages_df(spark, rows):
    """Create a pages DataFrame from ``(page_id, html, url)`` rows."""
    return documents(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


@contextmanager
def recording(monkeypatch, module, name):
    """Spy on a function and yield a list that records the first argument of each call."""
    calls, original = [], getattr(module, name)
    with monkeypatch.context() as patch:
        patch.setattr(
            module,
            name,
            lambda first_arg, *args: calls.append(first_arg)
            or original(first_arg, *args),
        )
        yield calls
