"""Small test corpora with edge cases. All texts are synthetic."""

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from idmend.sources.frames import literal_frame

DOCUMENTS_SCHEMA = StructType().add("doc_id", "long").add("text", "string")
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "count",
    "words",
    "lines",
    "spans",
    "score",
    "start",
    "kind",
    "fingerprint",
    "label",
    "a.b",
)


def generate_text(seed, n_words, words_per_line=None):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(["ka", "lo", "mi", "né", "ru", "ße", "ta", "vo"], k=4))
        for _ in range(n_words)
    ]
    step = words_per_line or n_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "?!"),
    (9005, "İSTANBUL ΟΔΟΣ Ünï côdé 字😀 é \x00 <|endoftext|> it's 12.5,a."),
    (9006, generate_text("long", 30_000, 12)),
    (9007, "a row that comes twice"),
    (9007, "a row that comes twice"),
    (9008, "rival text"),
    (9008, "the greater rival text"),
    (9008, None),
    (None, "a row without an id"),
    (-5, "a negative id"),
    (2**62, "a huge id"),
]


def make_corpus_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    extra_columns = [F.lit("extra").alias(name) for name in CLASHING_COLUMNS]
    return literal_frame(spark, rows, schema).select("*", *extra_columns).coalesce(3)


def expected_texts_by_id(rows):
    """Return the maximum text per ID, sorted by ID. Null IDs are dropped and null texts are treated as empty."""
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return dict(sorted(texts.items()))


def tokenize(text, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"):
    return re.findall(pattern, (text or "").encode().lower().decode())


def write_tables(path, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def collect_by_id(df):
    """Collect rows as dictionaries, keyed by the first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[df.columns[0]]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
