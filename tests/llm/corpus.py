"""Small corpora for tests. All text, including low-quality and toxic samples, is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from duebook import crosscheck
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "12 34 !!",
    "a\x00b \x1c\x1f c\u00a0 d\u2003 \u0085 e\u3000\n f",
    "İstanbul ΣΑΣ Straße 𠀀𠀀 🙂 e\u0301 日本語。 テスト",
    "it's  they'll\n\n 'd <|endoftext|> x\r\n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *(
        "key",
        "row",
        "line",
        "numbers",
        "words",
        "size",
        "count",
        "host",
        "path",
        "rule",
        "ids",
    ),
    *(
        "member",
        "kept",
        "junk",
        "label",
        "score",
        "notices",
        "overlaps",
        "n_words",
        "start",
    ),
]


def generate_text(rng, n_words, syllables="ka ri to mu sen da lo pe vi nor ah ul"):
    """Generate random text in which short words recur frequently."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    """Apply `n_edits` random edits, each deleting a word or replacing it with one or two words."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = generate_text(
            rng, rng.choice([0, 1, 1, 2]) if len(words) > 1 else 1
        ).split()
    return " ".join(words)


def generate_long_text(n_words=60_000):
    return generate_text(random.Random(n_words), n_words)


def table(spark, column_types, rows):
    """Create a DataFrame from tuples and a mapping of column names to Arrow types."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def documents(spark, rows, **extra_columns):
    """Create a multi-partition (doc_id, text, ...) DataFrame with conflicting column names added."""
    docs = table(
        spark, {"doc_id": pa.int64(), "text": pa.string(), **extra_columns}, rows
    )
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    ).repartition(3)


def with_edge_case_rows(texts):
    """Enumerate `texts`, then append edge-case texts, a duplicate row, a reused ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under the same id"),
        (None, "no id"),
        (None, None),
    ]


def read_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def read_labelled_corpus(spark, data_dir):
    return [
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    ]


def assert_matches_duckdb(actual, query_name, data_dir):
    """Assert that the schema and rows of `actual` match the named DuckDB reference query."""
    with duckdb.connect() as connection:
        for view in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        expected = connection.sql(crosscheck.render_statement(query_name))
        dtypes = [
            str(dtype).lower().replace("varchar", "string") for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, dtypes))
        assert_same_rows(actual.collect(), expected.fetchall())
