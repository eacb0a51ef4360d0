"""Test corpus builders. All texts are synthetic, including the low-quality and malformed ones."""

import random
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from storemetrics import llm
from storemetrics.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from storemetrics.session import create_local_df

TABLES = {table.name: table for table in (DOCUMENTS, LABELS, BENCHMARK, PAGES)}
SYLLABLES = {"aa": "ta ri mo ne su la ko pi", "bb": "schö gür wex zy fäd bü qua jä"}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key lot ticket size shard slot part rank segment words fingerprint count kept language model variant"
    " positions held_out host declared vote epoch drawn common first one stays"
).split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "aa"
    source: str | None = "web"
    n_chars: int | None = None


def create_docs_df(spark: SparkSession, docs, num_partitions: int = 3) -> DataFrame:
    return create_local_df(spark, [Doc(*doc) for doc in docs], DOCUMENTS.ddl).coalesce(
        num_partitions
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate sentences in a synthetic language where short words are the most frequent."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(num_words)
    )
    return " ".join(
        word + "." * (position % 11 == 10) for position, word in enumerate(words)
    )


def edge_case_texts() -> list[str | None]:
    """Return empty, blank, very long and unusual Unicode texts, including duplicates and shared passages."""
    shared_passage = generate_text(1, 40)
    return [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "Two WORDS",
        "ÉCLAIR İstanbul ß ǅ no break em space nul\x00byte unit\x1fseparator next\x85line 😀 ▁ 漢字",
        "a line\n\na line\n \n \na line\r\nA line\n#*$%&|<> !?",
        "spam " * 60,
        "x" * 30_000,
        generate_text(2, 30_000),
        shared_passage,
        shared_passage,
        shared_passage.upper(),
        f"{generate_text(3, 17)}\n{shared_passage}\t{generate_text(4, 9)}",
        *(generate_text(seed, 5 * seed) for seed in range(5, 25)),
    ]


def edge_case_corpus_tables() -> dict[str, list]:
    """Return corpus tables with unique document ids spanning the bigint range, and nulls in the other columns."""
    texts = edge_case_texts()
    ids = [-(2**63), *range(-3, len(texts) - 5), 2**63 - 1]
    sources = ["web", "web", None, "", "Web", "é", "😀", "￮"]
    items = [
        generate_text(1, 25),
        generate_text(9, 14).upper(),
        "two, words!",
        "spam spam",
        None,
        "",
        "?!",
        generate_text(99, 30),
    ]
    return {
        "documents": [
            Doc(doc_id, text, [None, *["aa"] * 6][n % 7], sources[n % 8])
            for n, (doc_id, text) in enumerate(zip(ids, texts, strict=True))
        ],
        "labels": [
            (n, [1, 1, 1, 0, None][n % 5], [0, None, 0, 1][n % 4]) for n in range(7, 40)
        ],
        "benchmark": [
            *zip([10, 9, 100, -1, 5, 6, 7, 8], items, strict=True),
            (10, items[0]),
            (2, items[0]),
        ],
        "pages": [
            (1, None, None),
            (2, "", ""),
            (3, "http://a.example/", f"<html lang=aa><p>{generate_text(7, 50)}<"),
        ],
    }


def write_corpus(folder, **rows_by_table) -> str:
    """Write the corpus tables to `folder` as Parquet; omitted tables are written empty."""
    for name, table in TABLES.items():
        records = [
            dict(zip(table.columns, row, strict=True))
            for row in rows_by_table.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(table.schema)),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_corpus_sql(name: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run one of the library's SQL queries against the corpus with DuckDB."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        for table, arrow_table in extra_tables.items():
            connection.register(table, arrow_table)
        return connection.sql(
            Path(llm.__file__).with_name("sql").joinpath(f"{name}.sql").read_text()
        ).to_arrow_table()
