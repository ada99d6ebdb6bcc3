"""Verify that multi-step jobs return the same result when all shuffle and cached data is lost after each step."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import desc

from tests.support import to_multiset, simulate_executor_loss
from tillbook.operators.baskets import Baskets
from tillbook.operators.components import connected_components
from tillbook.operators.ordering import row_numbers
from tillbook.operators.pagerank import basket_pagerank

JOBS = {
    "ranking": lambda df: row_numbers(df, [desc("item"), "basket"]),
    "components": lambda df: connected_components(df, "basket", "item"),
    "pagerank": lambda df: basket_pagerank(Baskets.of(df, "basket", "item"), steps=5),
}


@pytest.mark.parametrize("job", JOBS)
def test_job_recovers_from_executor_loss(spark, monkeypatch, job):
    df = spark.range(60).selectExpr("id div 3 AS basket", "id * id % 47 AS item")
    expected = to_multiset(JOBS[job](df))
    original_write = DataFrameWriter.parquet

    def write_and_simulate_executor_loss(writer, path):
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_simulate_executor_loss)
    assert to_multiset(JOBS[job](df)) == expected
