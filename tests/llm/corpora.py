"""Small synthetic test corpora. All texts, languages and insults in them are fictional."""

import random
from pathlib import Path

import duckdb

import stormledger.llm

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka ri to mu sen da ko ni".split(),
    "bb": "sch ung ver lich ei ach tz ö".split(),
    "cc": "жи во да ль ство при ка на".split(),
}
LONG_TEXT = "kari tomu senda koni rito.\n" * 40_000
# Nulls, blank strings, a very long text, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None, None),
    (9002, "", "aa"),
    (9003, " \t\n", "aa"),
    (9004, LONG_TEXT, "aa"),
    (9005, "dani koto", "aa"),
    (9005, "dani koto", "aa"),
    (None, "musen rika", None),
]


def generate_text(rng, n_words, lang="aa"):
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def generate_multilingual_corpus(lang_weights, n_docs, seed=0):
    rng = random.Random(seed)
    langs = rng.choices(list(lang_weights), list(lang_weights.values()), k=n_docs)
    return [
        (doc_id, generate_text(rng, rng.randint(20, 80), lang), lang)
        for doc_id, lang in enumerate(langs)
    ]


def documents(spark, rows, *extra_columns):
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows, adding string ``extra_columns`` to test name collisions."""
    df = spark.createDataFrame([(*row, None)[:3] for row in rows], DOCUMENT_SCHEMA)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_columns))


def run_reference_sql(data_dir, name):
    """Run a reference SQL query from ``stormledger.llm`` in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(
            (Path(stormledger.llm.__file__).parent / "sql" / f"{name}.sql").read_text()
        ).fetchall()


def get_component_ids(ids, edges):
    """Return the smallest ID in each node's connected component. ``edges`` are pairs of indices into ``ids``."""
    parent = list(range(len(ids)))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge), key=ids.__getitem__)
        parent[max_root] = min_root
    return [ids[find_root(node)] for node in range(len(ids))]
