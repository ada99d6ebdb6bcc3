"""Test a skewed corpus (one third exact duplicates, one third near duplicates) with executor loss after each step."""

from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import documents, replace_random_words, random_text
from tests.llm.test_repeated_passages import remove_passages_reference
from tests.support import to_multiset, simulate_executor_loss
from tillbook.llm.jaccard_join import SimilarityConfig, group_near_duplicates
from tillbook.llm.repeated_passages import remove_repeated_passages
from tillbook.session import session_settings

HOT_GROUP_SIZE = 1000


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = Random(3)
    base_text = random_text(rng, 150)
    footer = random_text(rng, 45)
    near_duplicates = [
        replace_random_words(rng, base_text, 1) for _ in range(HOT_GROUP_SIZE)
    ]
    return [
        *[base_text] * HOT_GROUP_SIZE,
        *near_duplicates,
        *(f"{random_text(rng, 60)} {footer}" for _ in range(HOT_GROUP_SIZE)),
    ]


@pytest.fixture
def table_sizes(spark, monkeypatch):
    """Record each intermediate table's row count. Broadcast joins are disabled to mimic a large corpus."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_simulate_executor_loss(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_simulate_executor_loss)
    monkeypatch.setattr("tillbook.llm.frames._FACTS_BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield row_counts


def test_groups_near_duplicates_without_materializing_all_pairs(
    spark, texts, table_sizes
):
    grouped_df = group_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(tile_shingles=20_000)
    )
    expected = {
        doc_id: 0 if doc_id < 2 * HOT_GROUP_SIZE else doc_id
        for doc_id in range(3 * HOT_GROUP_SIZE)
    }
    assert dict(grouped_df.select("doc_id", "component_id").collect()) == expected
    assert max(table_sizes) < 30 * HOT_GROUP_SIZE


def test_repeated_passages_are_removed_across_shards(spark, texts, table_sizes):
    result_df = remove_repeated_passages(
        documents(spark, enumerate(texts)), part_bytes=50_000
    ).select("doc_id", "kept")
    assert to_multiset(result_df) == to_multiset(
        enumerate(kept_bytes for _, kept_bytes in remove_passages_reference(texts, 200))
    )
    assert max(table_sizes) < sum(map(len, texts)) / 4
