"""Helpers for building small synthetic test corpora."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from edgemeter.crosscheck import load_duckdb_sql


def make_documents(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Build documents from `(doc_id, text[, source])` rows. Each extra column holds its own name."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in extra_columns:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def words(seed: int, count: int, variety: int = 100_000) -> list[str]:
    rng = Random(seed)
    return [f"w{rng.randrange(variety)}" for _ in range(count)]


def generate_text(seed: int, count: int, variety: int = 100_000) -> str:
    return " ".join(words(seed, count, variety))


def apply_random_edits(tokens: list[str], num_edits: int, seed: int) -> str:
    """Randomly replace, insert or delete tokens and return the resulting text."""
    rng, result = Random(seed), list(tokens)
    for _ in range(num_edits):
        index = rng.randrange(len(result))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        result[index : index + num_removed] = [f"e{rng.random()}"] * num_added
    return " ".join(result)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}


def run_corpus_sql(data_dir: str, query, name: str | None = None) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(load_duckdb_sql(query, name)).to_arrow_table()
