"""Synthetic documents for the tests."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta ve wi xo yu zä an er in on".split()
STOP_WORDS = "the of and to a in is it".split()


def generate_text(n_words, seed):
    """Generate text from pseudo-words and stop words, with punctuation and line breaks."""
    rng = random.Random(seed)

    def generate_word():
        pseudo_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(STOP_WORDS) if rng.random() < 0.3 else pseudo_word

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(n_words)
    ).strip()


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def replace_random_words(text, fraction, seed):
    """Replace roughly ``fraction`` of the words with random tokens."""
    rng = random.Random(seed)
    return " ".join(
        f"x{rng.getrandbits(40)}" if rng.random() < fraction else word
        for word in split_into_words(text)
    )


# Nulls, empty and very long texts, unusual whitespace, a duplicate row, and one ID with two texts.
EDGE_CASE_ROWS = [
    (None, generate_text(70, "no id")),
    (None, None),
    (-5, None),
    (-4, ""),
    (-3, " \t\n\x0b\x0c\r "),
    (-2, "one"),
    (-1, "\ufeffnb\u00a0sp \u2003em \x1c\x85 \x00 😀 e\u0301 Ünï 漢字 "),
    (2**62, generate_text(60_000, "long")),
    (2**62 + 1, "z" * 200_000),
    (900, generate_text(80, "twice")),
    (900, generate_text(80, "twice")),
    (901, generate_text(60, "first")),
    (901, generate_text(60, "second")),
]


def table(rows, **dtypes):
    columns = list(zip(*rows)) or [[] for _ in dtypes]
    return pa.table(
        {
            name: pa.array(values, dtype)
            for (name, dtype), values in zip(dtypes.items(), columns)
        }
    )


def documents(spark, rows, *extra_columns):
    """Build a multi-partition ``(doc_id, text)`` DataFrame, adding ``extra_columns`` to test name collisions."""
    docs_df = spark.createDataFrame(table(rows, doc_id="int64", text="string"))
    return docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in extra_columns)
    ).repartition(3)


def benchmark(spark, rows):
    return spark.createDataFrame(table(rows, item_id="int64", text="string"))


def stored(folder, table_name, *columns):
    rows = pq.read_table(
        Path(folder, f"{table_name}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def write_documents(folder, rows):
    pq.write_table(
        table(rows, doc_id="int64", text="string"), Path(folder, "documents.parquet")
    )
    return str(folder)
