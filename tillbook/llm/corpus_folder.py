"""Read a corpus from a folder of Parquet tables and locate its tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.llm.samples import SampleBound, join_labels

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


class CorpusFolder:
    """A reader for the ``documents``, ``labels`` and ``benchmark`` tables under a path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/{name}.parquet")

    def documents(self) -> DataFrame:
        """Return the documents with ``doc_id``, ``text`` and any other source columns."""
        return self._table("documents")

    def labelled(
        self, label_col: str, bound: SampleBound, held_out: Column | None = None
    ) -> DataFrame:
        """Return a bounded sample of ``text`` and ``label`` for one label column, excluding held-out IDs."""
        labels = self._table("labels")
        return join_labels(
            self.documents(),
            labels if held_out is None else labels.filter(~held_out),
            label_col,
            bound,
        )

    def benchmark(self) -> DataFrame:
        """Return the benchmark items, using each item's text as its ``question``."""
        return self._table("benchmark").select("item_id", col("text").alias("question"))


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the file's path under ``folder``, defaulting to ``TOKENIZER_DIR``. Executors do not need access to it."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / filename)
