"""Helpers for small test corpora. All texts in this directory are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, get_physical_plan, get_sample_data_dir
from wayfare.llm.queries import get_expected_sql

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "count",
    "size",
    "length",
    "digest",
    "start",
    "score",
    "spans",
    "label",
    "row",
    "key",
)


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text) pairs, plus ``CONFLICTING_COLUMNS``."""
    rows = create_df(spark, rows, "doc_id long, text string").repartition(3)
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def load_sample_rows(table: str, scale_factor: str = "sf0.01") -> list[dict]:
    return pq.read_table(
        Path(get_sample_data_dir(scale_factor), f"{table}.parquet")
    ).to_pylist()


def load_sample_texts() -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in load_sample_rows("documents")]


def run_corpus_sql(query_name: str) -> pa.Table:
    """Run a corpus query's reference SQL against the sample tables in DuckDB."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(
                f"{get_sample_data_dir('sf0.01')}/{table}.parquet"
            ).create_view(table)
        return connection.sql(get_expected_sql(query_name)).to_arrow_table()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(
    rng: random.Random, count: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(df)))


def held_out_accuracy(
    predictions: DataFrame, label_col: str, scale_factor: str
) -> float:
    """Return balanced accuracy (mean per-class recall) on the held-out labelled documents."""
    labels = {
        row["doc_id"]: row[label_col]
        for row in load_sample_rows("labels", scale_factor)
    }
    rows = [
        row for row in predictions.collect() if row.held_out and row.doc_id in labels
    ]
    y_true, y_pred = np.array([(labels[row.doc_id], row.predicted) for row in rows]).T
    return np.mean([np.mean(y_pred[y_true == label] == label) for label in (0, 1)])
