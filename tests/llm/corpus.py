"""Helpers for building small test corpora. All words, names and numbers are synthetic."""

import random
from itertools import product

import pyarrow.parquet as pq

from tests.builders import make_df

DOCUMENTS_SCHEMA = {"doc_id": "BIGINT", "text": "STRING"}
VOCABULARY = [
    "".join(syllables)
    for syllables in product("ba ke li mo nu ré sö ti ña zu vo qui".split(), repeat=3)
]

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = "key start stop spans digest row copy own_0 label tile weight size slab salt whole pos a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "ÑANDÚ 東京  🙂 \x00 á",
    "z" * 70_000,
    "\n" * 50,
]


def generate_text(n_words, seed, vocabulary=VOCABULARY):
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def replace_random_words(text, n_edits, seed):
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(spark, rows):
    """Build a documents DataFrame from an id-to-text dict or from (id, text) pairs."""
    return make_df(
        spark, DOCUMENTS_SCHEMA, list(rows.items() if isinstance(rows, dict) else rows)
    ).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def are_conflicting_columns_preserved(df):
    distinct_rows = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    return distinct_rows == [tuple(f"own {name}" for name in CONFLICTING_COLUMNS)]


def stored(data_dir, table_name, key_col, value_col):
    """Read a Parquet table into a dict mapping `key_col` to `value_col`."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))
