"""Small test corpora and shared test helpers. All texts are synthetic."""

import random
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.llm.corpus import CORPUS_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two   WORDS\n",
    "no break here\x1cor\x85here",
    "ÉTÉ été İstanbul ß 日本語のテキスト 🙂🙂 \x00 nul",
    "line\nline\n\n \nline\r\nline",
    "it's we'll 123456 <|endoftext|> $#&|<>*%",
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with up to three partitions from (id, text[, language[, source]]) tuples."""
    return table(spark, rows, CORPUS_SCHEMAS["documents"]).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*names, "odd.`name")})


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 300) -> str:
    """Generate random text with Zipf-distributed word frequencies, as in natural language."""
    ranks = rng.choices(
        range(vocab_size), [1 / (rank + 1) for rank in range(vocab_size)], k=num_words
    )
    return " ".join(f"w{rank}" for rank in ranks)


def split_words(text: str | None, *, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as a sorted list of tuples."""
    return in_order(tuple(row) for row in df.select(*columns).collect())


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def connect_corpus_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each corpus table and a ``crc32`` UDF."""
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), [str], int
    )
    for name in CORPUS_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    return connection


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
