"""Build size-limited samples of labelled texts for training classifiers."""

from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tillbook.functions.expressions import named, quoted
from tillbook.llm.frames import sanitize_text


class SampleBound(NamedTuple):
    """Training sample limits: sampling stops at ``rows`` texts or once their total size reaches ``bytes``."""

    rows: int = 10_000
    bytes: int = 24 * 2**20


def join_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, bound: SampleBound
) -> DataFrame:
    """Sample up to ``bound.rows`` labels by ``doc_id`` hash and broadcast-join them to return ``text`` and ``label``.

    Label rows are deduplicated, and those with a null id or label are dropped.
    """
    valid_labels = (
        labels.select("doc_id", *named(label=quoted(label_col))).dropna().distinct()
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id", "label").limit(
        bound.rows
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )


def sample_examples(
    labelled: DataFrame, bound: SampleBound
) -> tuple[pa.Array, pa.Array]:
    """Sample distinct ``text`` and ``label`` rows and return the untruncated texts and their labels.

    Rows are selected by content hash, so the sample and its order do not depend on partitioning. Sizes are
    collected first so that only texts within the bound are fetched to the driver.
    """
    examples = labelled.dropna(subset="label").select(
        sanitize_text().alias("text"), "label"
    )
    examples = examples.withColumn("draw", xxhash64("text", "label"))
    sizes = (
        examples.select("draw", octet_length("text"))
        .distinct()
        .orderBy("draw")
        .take(bound.rows)
    )
    cumulative_bytes = accumulate((size for _, size in sizes), initial=0)
    sampled_hashes = [
        row_hash
        for (row_hash, _), used_bytes in zip(sizes, cumulative_bytes)
        if used_bytes < bound.bytes
    ]
    selected = (
        examples.filter(col("draw") <= sampled_hashes[-1]).distinct()
        if sampled_hashes
        else examples.limit(0)
    )
    sample = selected.toArrow().sort_by("draw")
    return sample["text"].combine_chunks(), sample["label"].combine_chunks()
