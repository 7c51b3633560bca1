"""Helpers for building small synthetic test corpora."""

import random

import pyarrow.parquet as pq

from starmill.runtime import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count size digest salt range shard row hash copies text_hash prediction score component_id n_words kept "
    "spans words seed serial first address header payload weight target"
).split()
SYLLABLES = {
    "aa": "ka lo mi tu ne ra",
    "bb": "sch ung ei ber ßt öl",
    "cc": "да не ко ли мир ты",
}


def prose(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def edited(text, *positions):
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        f"other{i}x{positions[0]}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def documents(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    return create_small_dataframe(spark, padded, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'unrelated' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "1 AS `odd.name`",
    )


def make_edge_case_rows():
    """Return rows with nulls in each column, empty and very long texts, unusual whitespace, and duplicate IDs and rows."""
    return [
        (9001, None, "aa", "web"),
        (9002, "", None, None),
        (9003, " \t\r\n\x0b\x0c ", "bb", None),
        (9004, "12 -- 34 !!", "aa", "web"),
        (9005, "a\xa0b c \x85 é😀 \x1c d\x00e\n\nÉ  É　 x", None, "odd"),
        (9006, prose("long", 30_000), "aa", "web"),
        (None, prose("no id", 70), "aa", "web"),
        (None, prose("no id either", 70, "bb"), "bb", "web"),
        (9007, prose("twice", 80), "aa", "web"),
        (9007, prose("twice", 80), "aa", "web"),
        (9008, prose("one id", 60), "aa", "odd"),
        (9008, prose("two texts", 90, "cc"), "cc", "odd"),
        (-(2**63), prose("least id", 55), "aa", "web"),
        (2**63 - 1, prose("greatest id", 55), "aa", "web"),
    ]


def read_sample_rows(
    sample_dir, table="documents", columns=("doc_id", "text", "lang", "source")
):
    return list(
        zip(
            *pq.read_table(f"{sample_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
