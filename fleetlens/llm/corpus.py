"""Corpus table schemas, and column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    row_number,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from fleetlens.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a full corpus table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        table_path(tables_dir, table_name)
    )


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Check if the CRC-32 of ``doc_id`` as decimal text, modulo ``num_folds``, is ``fold``. Null ids never match."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, fields: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of that name."""
    struct_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(struct_col, fields)
    return struct_df.withColumns(
        {
            name: col(struct_col)[name]
            for name in struct_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def row_digest(documents: DataFrame) -> Column:
    """Compute a 16-byte hash that matches for two documents only if all their columns are equal."""
    fields = [
        sha2("text", 256) if name.lower() == "text" else column(name)
        for name in documents.columns
    ]
    row_json = to_json(struct(*(field.alias(str(i)) for i, field in enumerate(fields))))
    return substring(unhex(sha2(row_json, 256)), 1, 16)


def deduplicate_rows(documents: DataFrame, digest_col: str) -> DataFrame:
    """Deduplicate identical rows, adding each row's :func:`row_digest` as ``digest_col``."""
    row_number_col = unique_column_name(documents, f"{digest_col}_place")
    numbered_df = documents.withColumn(digest_col, row_digest(documents)).withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(digest_col).orderBy("doc_id")),
    )
    return numbered_df.filter(col(row_number_col) == 1).drop(row_number_col)
