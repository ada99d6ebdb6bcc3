"""PageRank on the item co-occurrence graph, with edges weighted by the number of baskets containing both items.

Item-to-item edges are never built. Each iteration gathers item scores into their baskets and scatters each
basket's sum back to its items, so it costs two passes over the memberships regardless of basket size.

Items and baskets are each hash-partitioned into blocks, whose memberships are packed into arrays once. An iteration
then shuffles one numeric array per pair of blocks, rather than one row per membership. A slot in such an array is
called a port. It represents either one item, however many of its baskets are in the other block, or all of an item
block's members in one large basket. This prevents hot items and large baskets from skewing block sizes.
"""

from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from tillbook.functions.expressions import named
from tillbook.operators.baskets import Baskets
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import union_by_name
from tillbook.session import (
    materialize,
    materialize_all,
    ship_library,
    eager_shuffle_cleanup,
    create_literal_df,
)

ENTRIES_PER_SHARD = 20_000
_SHARDS_PER_BLOCK = 16
_STEPS_PER_STAGE = 4
_MESSAGE_SCHEMA = "block long, peer long, values array<double>"


def _flatten_column(rows: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(rows[column]).to_numpy()


def _pack_blocks(entries: DataFrame, num_blocks: int, *sum_cols: str) -> DataFrame:
    """Pack distinct (``node``, ``port``, ``peer``) entries into one row of arrays per ``block``.

    ``nodes`` and ``ports`` hold each entry's index into ``ids`` and into the block's ports. Ports are ordered by
    ``peers``, and ``bounds`` holds each peer's start offset. The columns in ``sum_cols`` are summed per node.
    """

    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.take(np.lexsort((rows["port"].to_numpy(), rows["peer"].to_numpy())))
        peer = rows["peer"].to_numpy()
        port = rows["port"].to_numpy()
        ports = np.cumsum(
            np.append(False, (peer[1:] != peer[:-1]) | (port[1:] != port[:-1]))
        )
        peers, peer_starts = np.unique(peer, return_index=True)
        ids, nodes = np.unique(rows["node"].to_numpy(), return_inverse=True)
        indices = {
            "nodes": nodes,
            "ports": ports,
            "bounds": np.append(ports[peer_starts], ports[-1] + 1),
        }
        arrays = {name: values.astype(np.int32) for name, values in indices.items()} | {
            "peers": peers,
            "ids": ids,
        }
        arrays |= {name: np.bincount(nodes, rows[name].to_numpy()) for name in sum_cols}
        return pa.table(
            {"block": rows["block"][:1]}
            | {name: [values] for name, values in arrays.items()}
        )

    schema = "block long, nodes array<int>, ports array<int>, bounds array<int>, peers array<long>, ids array<long>"
    schema += "".join(f", {name} array<double>" for name in sum_cols)
    return (
        entries.repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(pack_block, schema)
    )


def _build_graph(baskets: Baskets, entries_per_shard: int) -> list[DataFrame]:
    """Return the item-to-``id`` mapping, the blocks of non-isolated items, and the hub blocks.

    A hub is a basket with multiple items. Item blocks store each item's hub count (``hubs``) and weighted
    degree (``links``).
    """
    unique_id = monotonically_increasing_id()
    items, hubs = materialize_all(
        baskets.supports.select("item", unique_id.alias("id")),
        baskets.sizes.filter("size > 1").withColumn("hub", unique_id),
    )
    members = lookup(
        lookup(baskets.members, hubs, "basket", "inner"), items, "item", "inner"
    )
    members = materialize(members.select("id", "hub", "size"))
    num_blocks = max(1, ceil(members.count() / (entries_per_shard * _SHARDS_PER_BLOCK)))
    is_large = col("size") > entries_per_shard

    def build_entry_cols(node_col: str, peer_col: str) -> list:
        routing_cols = named(
            block=f"pmod(xxhash64({node_col}), {num_blocks})",
            peer=f"pmod(xxhash64({peer_col}), {num_blocks})",
            node=node_col,
        )
        return [
            *routing_cols,
            when(is_large, -1 - col("hub")).otherwise(col("id")).alias("port"),
        ]

    item_entries = members.groupBy(*build_entry_cols("id", "hub")).agg(
        *named(hubs="count(*)", links="sum(size - 1)")
    )
    unsharded, sharded = (
        members.filter(condition).select(*build_entry_cols("hub", "id"))
        for condition in (~is_large, is_large)
    )
    hub_entries = union_by_name([unsharded, sharded.distinct()])
    return [
        items,
        *materialize_all(
            _pack_blocks(item_entries, num_blocks, "hubs", "links"),
            _pack_blocks(hub_entries, num_blocks).drop("ids"),
        ),
    ]


def _sum_incoming_messages(block: pa.Table, messages: pa.Table) -> np.ndarray:
    """Sum the incoming port values for each node in a block."""
    values = _flatten_column(
        messages.filter(pc.field("peer") >= 0).sort_by("peer"), "values"
    )
    return np.bincount(
        _flatten_column(block, "nodes"), values[_flatten_column(block, "ports")]
    )


def _build_outgoing_messages(block: pa.Table, values: np.ndarray) -> pa.Table:
    """Build one message per peer block, with node values summed by port."""
    port_sums = np.bincount(
        _flatten_column(block, "ports"), values[_flatten_column(block, "nodes")]
    )
    peers = _flatten_column(block, "peers")
    payloads = pa.ListArray.from_arrays(_flatten_column(block, "bounds"), port_sums)
    return pa.table(
        {
            "block": peers,
            "peer": np.full_like(peers, block["block"][0].as_py()),
            "values": payloads,
        }
    )


def _scores(
    base: float, damping: float, items: pa.Table, messages: pa.Table
) -> pa.Table:
    """Compute the score (``value``) of each ``id`` in a block, subtracting the item's own contribution to its hubs."""
    ids = _flatten_column(items, "ids")
    scores = np.full(len(ids), base)
    if messages.num_rows:
        own_contributions = _flatten_column(
            messages.filter(pc.field("peer") < 0), "values"
        )
        scores += damping * (
            _sum_incoming_messages(items, messages)
            - _flatten_column(items, "hubs") * own_contributions
        )
    return pa.table({"id": ids, "value": scores})


def _gather(
    base: float, damping: float, items: pa.Table, messages: pa.Table
) -> pa.Table:
    """Send item contributions to their hubs, plus a copy to a placeholder block that echoes it back."""
    contributions = _scores(base, damping, items, messages)[
        "value"
    ].to_numpy() / _flatten_column(items, "links")
    block_id = items["block"][0].as_py()
    return pa.concat_tables(
        [
            _build_outgoing_messages(items, contributions),
            pa.table(
                {
                    "block": [-1 - block_id],
                    "peer": [block_id],
                    "values": [contributions],
                }
            ),
        ]
    )


def _scatter(hubs: pa.Table, messages: pa.Table) -> pa.Table:
    if hubs.num_rows:
        return _build_outgoing_messages(hubs, _sum_incoming_messages(hubs, messages))
    return pa.table(
        {
            "block": messages["peer"],
            "peer": messages["block"],
            "values": messages["values"],
        }
    )


def _process_messages(
    messages: DataFrame,
    blocks: DataFrame,
    handler: Callable,
    schema: str = _MESSAGE_SCHEMA,
) -> DataFrame:
    # Re-alias the columns: messages derive from the same blocks, and cogroup inputs must not share column references.
    left, right = (df.toDF(*df.columns).groupBy("block") for df in (blocks, messages))
    return left.cogroup(right).applyInArrow(
        lambda block, incoming: handler(block, incoming), schema
    )


def basket_pagerank(
    baskets: Baskets,
    steps: int = 20,
    damping: float = 0.85,
    entries_per_shard: int = ENTRIES_PER_SHARD,
) -> DataFrame:
    """Return each ``item`` with its PageRank ``score`` after ``steps`` iterations from a uniform distribution.

    The scores of isolated items are redistributed evenly across all items, and all scores sum to 1. State is
    materialized every few iterations to limit recomputation after an executor is lost.

    Args:
        entries_per_shard: Baskets with more items than this are aggregated in shards. Also determines block size.
    """
    spark = baskets.members.sparkSession
    ship_library(spark)
    with eager_shuffle_cleanup(spark):
        items, item_blocks, hub_blocks = _build_graph(baskets, entries_per_shard)
        num_items = items.count()
        num_isolated = num_items - item_blocks.select(explode("ids")).count()

        # Every item receives the base score regardless of its edges. Isolated items receive nothing else.
        base = uniform_score = 1 / max(num_items, 1)
        messages = create_literal_df(spark, [], _MESSAGE_SCHEMA)
        for step in range(1, steps + 1):
            messages = _process_messages(
                _process_messages(
                    messages, item_blocks, partial(_gather, base, damping)
                ),
                hub_blocks,
                _scatter,
            )
            base = (1 - damping + damping * num_isolated * base) * uniform_score
            if step % _STEPS_PER_STAGE == 0 and step < steps:
                messages = materialize(messages)
        scores = materialize(
            _process_messages(
                messages,
                item_blocks,
                partial(_scores, base, damping),
                "id long, value double",
            )
        )
    return items.join(scores, "id", "left").select(
        "item", coalesce("value", lit(base)).alias("score")
    )
