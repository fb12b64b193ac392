"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wattloom.definitions import build_definition_sql
from wattloom.llm.corpus import SCHEMAS

TextsById = Mapping[int, str | None]

_TYPES = {"BIGINT": pa.int64(), "INT": pa.int32(), "STRING": pa.string()}
_SYLLABLES = "ba be da do fi ga ke ki lo lu ma mi ne no pa ri sa su te tö".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words of one to three syllables. Different seeds rarely share a word trigram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(4)}"
    return " ".join(words)


_PASSAGE = generate_text(1, 60)
EDGE_CASE_TEXTS: TextsById = {
    -(2**63): f"{generate_text(2, 30)} {_PASSAGE}",
    -7: None,
    0: "",
    1: " \t\n\x0b\x0c\r ",
    2: "one",
    3: "One",
    4: "two words",
    5: "É é ß İ 𝒳 中文\u00a0no\u2003break\x1cfield\x85next e\u0301 <|endoftext|> it's 12½  \n",
    6: "nul\0byte " * 30 + "\0" * 70,
    7: "\0" * 55,
    8: "a" * 400,
    9: "a" * 120,
    10: "ab " * 90,
    11: _PASSAGE,
    12: _PASSAGE,
    13: _PASSAGE.upper(),
    14: _PASSAGE.replace(" ", "\r\n"),
    15: f"{generate_text(3, 25)}\n{generate_text(3, 25)}\n\n \n \n#1 <b> 50% & $3 | *\n{generate_text(3, 25)}",
    16: "é" + _PASSAGE + "è",
    17: "ũ" + _PASSAGE + "ê",
    18: f"{generate_text(4, 30_000)} {_PASSAGE}",
    2**53 + 1: replace_random_words(_PASSAGE, 5, 1),
    2**63 - 1: f"{_PASSAGE} {generate_text(6, 5)}",
}

# Names the operators use for output or internal columns.
CONFLICTING_COLUMNS = """bucket count doc epoch hashes host ids is_toxic kept key n_removed n_words page path range row
    score size spans taken verdict weight words""".split()


def table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named corpus schema, filling missing fields with null."""
    columns = map(str.split, SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((column, _TYPES[sql_type]) for column, sql_type in columns),
    )


def documents(
    spark: SparkSession, texts: TextsById | Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame from texts, assigning ids from 0 unless they are provided."""
    pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    rows = (
        {"doc_id": doc_id, "text": text, "source": "web" if doc_id % 3 else None}
        for doc_id, text in pairs
    )
    return spark.createDataFrame(table("documents", rows))


def make_dirty_docs(docs: DataFrame) -> DataFrame:
    """Add a duplicate and a null-id copy of every row, plus extra columns with conflicting names."""
    null_id_docs = docs.selectExpr("NULL AS doc_id", "* EXCEPT (doc_id)")
    return (
        docs.union(docs)
        .union(null_id_docs)
        .selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))
    )


def write_corpus(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@cache
def stored_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table from a data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_texts(data_dir: str) -> TextsById:
    """Read the texts in a data directory, keyed by document id."""
    return {row["doc_id"]: row["text"] for row in stored_rows(data_dir, "documents")}


def reference_rows(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL definition in DuckDB over a directory's documents and return the rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return pa.table(connection.sql(build_definition_sql(name))).to_pylist()
