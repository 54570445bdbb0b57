"""Small corpora, and plain readings of the corpus tables."""

import random
import re
import string

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tasteweave.llm.tables import SCHEMAS
from tests.support import get_query_plan

DOCS_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for their own working columns, and one that needs quoting.
CLASHING_NAMES = (
    "row_key",
    "lines",
    "words",
    "copy",
    "block",
    "found",
    "rank",
    "ids",
    "host",
    "stretch",
    "a.b`c",
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ren tu sha vel or in é".split()


def generate_text(seed: int, n_words: int) -> str:
    """Made-up words, the short ones frequent, in sentences."""
    dice = random.Random(seed)
    words = (
        "".join(dice.choices(_SYLLABLES, k=dice.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + dice.choice(["", "", "", "", "", ",", "."]) for word in words
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns) or None)
    return [tuple(row.values()) for row in table.to_pylist()]


def query_duckdb_rows(data_dir: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).fetchall()


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *[lit(f"my {name}").alias(name) for name in CLASHING_NAMES])


def assert_passed_through(rows: list) -> None:
    assert rows and all(
        row[name] == f"my {name}" for row in rows for name in CLASHING_NAMES
    )


def assert_native(rows: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|RDD", get_query_plan(rows))
