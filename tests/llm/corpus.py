"""Small test corpora. All texts are synthetic, including the deliberately malformed ones."""

import random
import re
from collections import Counter
from pathlib import Path

import duckdb

from holdfast.llm.tables import SCHEMAS
from holdfast.runtime import create_small_dataframe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = (
    "ba be co da en fi go ha in jo ka le mi no or pa qu re si ta ul ve wo".split()
)
COMMON_WORDS = "the of and to in is that with".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\nTwo  Words\n",
    "12 345 6789",
    "no break spaces\x1c\x85here",
    "İstanbul ΣΟΦΟΣ straße 日本語のテキスト 🙂🙂 é",
    "nul\x00inside",
    "x" * 70_000,
    "again " * 30_000,
]
# Column names that the operators use internally, plus names that need quoting.
CONFLICTING_COLUMNS = "key count row score size block lot root mask label hash n_rows copies fingerprint kept_text a.b".split()


def prose(seed, words=120, syllables=SYLLABLES, common=COMMON_WORDS):
    """Generate sentences of synthetic words, separated by spaces or occasional line breaks."""
    rng, text = random.Random(seed), ""
    while words > 0:
        length = min(words, rng.randint(6, 16))
        sentence = [
            (
                rng.choice(common)
                if rng.random() < 0.3
                else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
            )
            for _ in range(length)
        ]
        text += " ".join(sentence).capitalize() + "." + rng.choice("  \n")
        words -= length
    return text[:-1]


def with_edge_case_rows(texts):
    """Return (doc_id, text) rows for ``texts``, plus edge-case texts, a duplicate row, a reused ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, prose("reused id")),
        (None, texts[2]),
        (None, prose("no id")),
        (None, None),
    ]


def documents(spark, rows, num_partitions=3):
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(result, replaced=()):
    preserved_columns = [name for name in CONFLICTING_COLUMNS if name not in replaced]
    assert len(set(result.columns)) == len(result.columns)
    assert {row[name] for row in result.collect() for name in preserved_columns} == {
        "mine"
    }


def to_multiset(df, *columns):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def write_corpus(spark, folder, **tables):
    """Write every corpus table to ``folder`` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        create_small_dataframe(spark, tables.get(name, []), schema).coalesce(
            2
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def run_duckdb_query(folder, sql):
    """Run DuckDB SQL over the corpus tables in ``folder``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            conn.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(sql).to_arrow_table()


def junk(seed):
    """Generate low-quality text by corrupting prose in one of four ways, selected by ``seed``."""
    words = prose(seed, 80).split()
    return [
        " ".join(word + "#$%&*"[len(word) % 5] * 3 for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:5] for _ in range(16)),
        " ".join(word.upper() + "!!" for word in words[:20] * 4),
    ][seed % 4]
