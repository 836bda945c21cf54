"""Small synthetic corpora and helpers for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "node",
    "score",
    "row",
    "document",
    "identity",
    "variant",
    "group",
    "terms",
    "a.b",
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "12345 !?"),
    (904, "one"),
    (
        905,
        "Ünï cödé\u00a0漢字 🙂 İstanbul ΟΔΟΣ e\u0301 \x00 \x1c <|endoftext|> \x01 it's",
    ),
    (908, "J\u030c Ab Cd.e, <|Endoftext|> X"),
    (906, "the same row twice"),
    (906, "the same row twice"),
    (907, "one id"),
    (907, "with two texts"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
]


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "tur", "esh", "va", "no", "pri", "du", "sen"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_duplicate_rows(text, count):
    """Return `count` each of exact duplicates, near-duplicates (unique last word) and nulls."""
    return [text] * count + [f"{text} {i}" for i in range(count)] + [None] * count


def table(spark, rows, **column_types):
    """Build a three-partition DataFrame with extra columns that collide with internal names."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.repeat(name, len(rows)) for name in COLLIDING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def make_documents_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def collect_records(df):
    return df.toArrow().to_pylist()


def sample(data_dir, table_name="documents", key="doc_id", column="text"):
    """Read a sample table and return a dict mapping `key` values to `column` values."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(arrow_table[key].to_pylist(), arrow_table[column].to_pylist(), strict=True)
    )


def find_connected_components(nodes, edges):
    """Return the connected components as a set of frozensets."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())
