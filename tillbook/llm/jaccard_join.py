"""Exact Jaccard similarity self-join on word shingles, with no missed pairs or estimated similarities.

1. Deduplicate the texts, then use prefix filtering to find those that could have a match.
2. Assign texts in the same size band that share a prefix shingle to a hub, the most representative text among them.
   A text is assigned to each of its hubs once, regardless of how many shingles they share.
3. Partition each hub's texts into tiles of bounded size. Within a tile, prune pairs using an upper bound on their
   overlap from bitmap signatures, then verify the remaining pairs by intersecting their sorted arrays.
4. Replicate the hub to all of its tiles. Texts connected to it need no cross-tile comparison, so the cost is linear
   in the size of a near-duplicate group. Only unconnected texts are probed against the hub's other tiles.

ASCII letters are lowercased and words are split on ASCII whitespace. Shingles are compared by 64-bit hashes.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, when

from tillbook.functions.expressions import named
from tillbook.llm.bitmap_tiles import Tile
from tillbook.llm.frames import (
    distinct_texts,
    map_texts,
    with_join_hint,
    store,
    materialize_and_release,
    unique_column_name,
    sanitize_text,
    join_text_attributes,
)
from tillbook.llm.shingle_prefixes import prefix_tokens
from tillbook.llm.words import shingle_sets
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import union_by_name

_BAND_RATIO = 1.5
# Per-text overhead in shingles, so the tile size limit bounds the number of texts as well as shingles.
_TEXT_WEIGHT = 128
_LINKS_SCHEMA = "hub bigint, text_no bigint, other bigint, similarity double"


class SimilarityConfig(NamedTuple):
    """Join settings. Texts match if their ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``tile_shingles`` limits how much a task compares at once and does not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    tile_shingles: int = 2**18

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction without floating-point error, so 0.9 is exactly 9/10."""
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        return Fraction(self.threshold).limit_denominator(10**6)

    def tiles_for(self, members: DataFrame, output_col: str) -> DataFrame:
        """Return the number of tiles needed for each hub's members."""
        return members.groupBy("hub").agg(
            ceil(F.sum(col("size") + _TEXT_WEIGHT) / self.tile_shingles).alias(
                output_col
            )
        )


def _count_shingles(texts: pa.Array, width: int) -> pa.Array:
    return pa.array(np.diff(shingle_sets(texts, width)[1]))


def _texts_with_shingle_counts(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = distinct_texts(docs, first_id="min(doc_id)")
    return store(
        texts.withColumn(
            "size",
            map_texts(
                texts, partial(_count_shingles, width=similarity.width), "bigint"
            ),
        )
    )


def _assign_hub_tiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign texts to tiles, returning ``hub``, ``text_no``, ``size``, ``tiles`` (the hub's tile count) and ``tile``.

    Pairs are compared in the smaller set's band, so each text is replicated down to its smallest possible match's band.
    """
    threshold = similarity.fraction
    band_expr = f"floor(log({_BAND_RATIO}, {{}}))".format
    min_size = f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    prefixes = store(prefix_tokens(texts, similarity.width, threshold))
    banded = prefixes.withColumn(
        "band", expr(f"explode(sequence({band_expr(min_size)}, {band_expr('size')}))")
    )
    hub_expr = f"min(if(hosting AND band = {band_expr('size')}, struct(own_share, text_no), NULL)).text_no"
    buckets = banded.groupBy("token", "band").agg(
        *named(hub=hub_expr, texts="count(*)")
    )
    candidates = lookup(
        banded,
        buckets.filter("texts > 1 AND hub IS NOT NULL"),
        ["token", "band"],
        "inner",
    )
    members = store(candidates.select("hub", "text_no", "size").distinct())
    tiled = lookup(members, similarity.tiles_for(members, "tiles"), "hub", "inner")
    return store(tiled.select("*", *named(tile="pmod(xxhash64(text_no), tiles)")))


def _compare_tile(
    rows: pa.Table, similarity: SimilarityConfig, every: bool
) -> pa.Table:
    """Find links between probe (``visiting``) rows and a tile's local rows, or among all rows if there are no probes.

    Without probes, also emit a row with a null ``other`` for each text that still needs a cross-tile comparison.
    """
    rows = rows.sort_by([("is_hub", "descending"), ("text_no", "ascending")])
    hub = rows["hub"][0].as_py()
    text_ids = rows["text_no"].to_pylist()
    is_probe = rows["visiting"].to_numpy()
    tile = Tile(*shingle_sets(rows["text"].combine_chunks(), similarity.width))
    local_indices = np.flatnonzero(~is_probe)
    if is_probe.any():
        comparisons = ((i, local_indices) for i in np.flatnonzero(is_probe))
    else:
        comparisons = ((i, local_indices[i + 1 :]) for i in local_indices[:-1])
    threshold = similarity.fraction
    links = [
        (hub, text_ids[i], text_ids[j], score)
        for i, candidates in comparisons
        for j, score in tile.links(i, candidates, threshold, every)
    ]
    if not is_probe.any() and rows["tiles"][0].as_py() > 1:
        pending = (
            i
            for i in local_indices[1:]
            if every or tile.component[i] != tile.component[0]
        )
        links += [(hub, text_ids[i], None, None) for i in pending]
    link_type = pa.struct(
        {
            "hub": pa.int64(),
            "text_no": pa.int64(),
            "other": pa.int64(),
            "similarity": pa.float64(),
        }
    )
    return pa.Table.from_struct_array(pa.array(links, link_type))


def _find_links(
    texts: DataFrame, similarity: SimilarityConfig, every: bool
) -> DataFrame:
    """Return similar (``text_no``, ``other``) pairs, possibly with duplicates.

    If ``every`` is true, return all pairs. Otherwise, return enough to preserve the connected components.
    """

    def compare_group(rows: pa.Table) -> pa.Table:
        return _compare_tile(rows, similarity, every)

    def compare_tiles(assignments: DataFrame) -> DataFrame:
        joined = texts.select("text_no", sanitize_text().alias("text")).join(
            with_join_hint(store(assignments)), "text_no"
        )
        rows = joined.select("*", *named(is_hub="text_no = hub"))
        return store(
            rows.groupBy("hub", "tile", "party").applyInArrow(
                compare_group, _LINKS_SCHEMA
            )
        )

    def assign_tiles(
        members: DataFrame,
        tile: str = "tile",
        party: str = "0L",
        visiting: str = "false",
    ) -> DataFrame:
        return members.select(
            "hub", "text_no", "tiles", *named(tile=tile, party=party, visiting=visiting)
        )

    members = _assign_hub_tiles(texts, similarity)
    all_tiles = "sequence(0, tiles - 1)"
    local_links = compare_tiles(
        assign_tiles(
            members, tile=f"explode(if(text_no = hub, {all_tiles}, array(tile)))"
        )
    )
    pending = local_links.filter("other IS NULL")
    if pending.isEmpty():
        return local_links

    pending = members.join(pending, ["hub", "text_no"], "left_semi")
    probe_batch_counts = similarity.tiles_for(pending, "parties")
    local_rows = assign_tiles(
        lookup(members, probe_batch_counts, "hub", "inner"),
        party="explode(sequence(0, parties - 1))",
    )
    other_tiles = f"explode(array_remove({all_tiles}, tile))"
    probe_batch = "pmod(xxhash64(hub, text_no), parties)"
    probe_rows = assign_tiles(
        lookup(pending, probe_batch_counts, "hub", "inner"),
        other_tiles,
        probe_batch,
        visiting="true",
    )
    return union_by_name(
        [local_links, compare_tiles(union_by_name([local_rows, probe_rows]))]
    ).filter("other IS NOT NULL")


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``digest``, ``group_id`` (the group's minimum ID) and representative flag ``leads``."""
    texts = _texts_with_shingle_counts(docs, similarity)
    links = _find_links(texts, similarity, every=False).select(
        *named(link="text_no", end="explode(array(text_no, other))")
    )
    components = connected_components(links, "link", "end").withColumnRenamed(
        "end", "text_no"
    )
    labelled = texts.drop("text").join(components, "text_no", "left")
    leader_expr = "min(struct(first_id IS NULL, first_id, digest))"
    leaders = (
        labelled.dropna(subset="component")
        .groupBy("component")
        .agg(*named(leader=leader_expr))
    )
    # Use text_no as the join key for singletons, to avoid skew from null keys landing in one task.
    with_leaders = lookup(
        labelled.withColumn("component", coalesce("component", "text_no")),
        leaders,
        "component",
    )
    group_cols = named(
        group_id="coalesce(leader.first_id, first_id)",
        leads="coalesce(leader.digest = digest, true)",
    )
    return with_leaders.select("digest", "copies", "size", "first_id", *group_cols)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, adding ``n_shingles``, ``component_id`` and ``first_copy_id``.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and ``first_copy_id`` is the minimum among
    exact duplicates. Both include the row itself. A text shorter than the shingle width forms a single shingle.
    Null, empty or blank texts have no shingles and match nothing. Rows are matched on text alone, even if their IDs
    are duplicated or null. A group with only null IDs has a null ``component_id``.
    """
    docs, attrs_col = join_text_attributes(
        docs,
        materialize_and_release(
            docs.sparkSession, partial(_cluster_texts, docs, similarity)
        ),
    )
    attrs = col(attrs_col)
    component_id = when(attrs["size"] > 0, attrs["group_id"]).otherwise(col("doc_id"))
    output_cols = {
        "n_shingles": attrs["size"],
        "component_id": component_id,
        "first_copy_id": attrs["first_id"],
    }
    return docs.withColumns(output_cols).drop(attrs_col)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` per near-duplicate group. Texts without words are always kept."""
    groups = materialize_and_release(
        docs.sparkSession, partial(_cluster_texts, docs, similarity)
    )
    duplicates = groups.filter("size > 0 AND (copies > 1 OR NOT leads)").select(
        "digest", "group_id", "leads"
    )
    joined, attrs_col = join_text_attributes(docs, with_join_hint(duplicates))
    attrs = col(attrs_col)
    digest_col = unique_column_name(joined, "digest")
    leaders = joined.filter(
        attrs["leads"] & col("doc_id").eqNullSafe(attrs["group_id"])
    )
    deduplicated = (
        leaders.withColumn(digest_col, attrs["digest"])
        .drop(attrs_col)
        .dropDuplicates([digest_col])
        .drop(digest_col)
    )
    return joined.filter(attrs.isNull()).drop(attrs_col).union(deduplicated)


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each similar pair of distinct texts once, as ``doc_id``, ``other_id`` and their exact ``similarity``.

    Each text is identified by its ``first_copy_id``. The output is quadratic in the size of a near-duplicate group,
    so use ``group_near_duplicates`` if only the groups are needed.
    """
    texts = _texts_with_shingle_counts(docs, similarity)
    ordered_pair = named(
        text_no="least(text_no, other)", other="greatest(text_no, other)"
    )
    pairs = (
        _find_links(texts, similarity, every=True)
        .select(*ordered_pair, "similarity")
        .distinct()
    )
    for join_key in ("text_no", "other"):
        pairs = lookup(
            pairs,
            texts.selectExpr(f"text_no AS {join_key}", f"first_id AS {join_key}_id"),
            join_key,
            "inner",
        )
    id_cols = named(
        doc_id="least(text_no_id, other_id)", other_id="greatest(text_no_id, other_id)"
    )
    return pairs.select(*id_cols, "similarity")
