"""Small synthetic text corpora for tests."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = """
row hash range first end place count text_hash fingerprint root found counts spans score shard slot words lines votes
walk regions once length task piece ids item seed tokens coverage redacted lang_pred kept toxic segment turns
""".split()

_SYLLABLES = {
    "en": "th er an in ing ed ou wh st ly nd".split(),
    "de": "sch ung keit ei ü pf tz ver ge ach ß".split(),
    "fr": "eau oi é è ç eux ment que ai tre".split(),
    "ru": "ст но ва ко ль ни ра же ть".split(),
}


def generate_text(seed, n_words, lang="en"):
    """Generate deterministic pseudo-words that loosely resemble the given language."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "One"),
    (904, "İ ÀB c d 😀😀 \x00 é \x1c f\x85g  "),
    (905, "12345 !!!"),
    (906, generate_text("long", 40_000)),
    (907, "x" * 100_000),
    (908, generate_text("twice", 60)),
    (908, generate_text("twice", 60)),
    (909, generate_text("one of an id", 50)),
    (909, generate_text("another of that id", 50)),
    (None, generate_text("no id", 45)),
    (None, generate_text("no id either", 45)),
    (None, None),
    (-(2**63), generate_text("smallest id", 12)),
]


def documents(spark, rows, key="doc_id"):
    """Build a multi-partition DataFrame from (id, text[, lang]) rows, with all `CLASHING_COLUMNS` added."""
    columns = [
        pa.array([row[0] for row in rows], pa.int64()),
        pa.array([row[1] for row in rows], pa.string()),
    ]
    table = pa.table(
        [*columns, pa.array([(*row, None)[2] for row in rows], pa.string())],
        [key, "text", "lang"],
    )
    return with_clashing_columns(spark.createDataFrame(table).repartition(3))


def with_clashing_columns(df):
    """Add each column in `CLASHING_COLUMNS` with the literal value `extra`."""
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def value_counts(df, *columns):
    """Count the occurrences of each combination of values in the given columns."""
    return Counter(tuple(row) for row in df.select(*columns).collect())
