"""Small test corpora and related helpers. All words and texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import accumulate, product
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows

VOCABULARY = ["".join(parts) for parts in product(*["bdklmnrst", "aeioué"] * 2)]
_CUMULATIVE_WEIGHTS = list(
    accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1))
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "École ÉCOLE İ \u212a ß",
    "no\u00a0break em\u2003space unit\x1fseparator nul\x00byte next\x85line",
    "emoji 😀😀 漢字 e\u0301 \u0301",
    "... !!! ???",
    "same same same same same same same same same same same same",
]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate random text with Zipf-distributed word frequencies."""
    return " ".join(
        rng.choices(VOCABULARY, cum_weights=_CUMULATIVE_WEIGHTS, k=num_words)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return rows(spark, enumerate(texts))


def rows(spark: SparkSession, pairs: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", pairs).coalesce(3)


def add_conflicting_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with those an operator uses."""
    return docs_df.withColumns(dict.fromkeys(names, F.lit("mine")))


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def terms_of(text: str | None) -> list[str]:
    return words_of(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def stored(data_dir: str, table: str = "documents", column: str = "text") -> dict:
    """Read one column of a sample table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def assert_matches_corpus_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert result_df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(
            collect_sorted_rows(result_df, *expected.columns), expected.fetchall()
        )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InPandas|InArrow", get_physical_plan(df)))
