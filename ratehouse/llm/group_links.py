"""Connected components within groups under a pairwise predicate, without materializing all pairs.

Each group is split into bounded-size blocks, and its most central member (the pivot) is replicated
to every block. Tasks compare within a block, skip already connected pairs, and emit one edge per
member. This resolves single-block groups and all members connected to the pivot in linear work.
Only the remaining members (stragglers) are then compared with the group's other blocks, one block
pair at a time. Connectivity is preserved, and no task holds more than two blocks at any group size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.batches import map_rows
from ratehouse.operators.joins import null_safe_join
from ratehouse.session import pin

# Takes a block's payloads; returns a function (member index, candidate indices) -> matching indices.
Matcher = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], Iterable[int]]]

_LINKS = "group long, blocks int, node long, parent long, reaches_pivot boolean"


def build_spanning_edges(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Return (``node``, ``parent``) edges spanning the connected components within each group.

    ``members`` is scanned several times. It must have ``group``, the group's number of ``blocks``,
    ``node``, ``centrality`` (highest for the best pivot) and the binary ``payload`` to compare.
    """
    large_groups = members.filter(F.col("blocks") > 1)
    pivots = (
        large_groups.groupBy("group", "blocks")
        .agg(F.max(F.struct("centrality", "node", "payload")).alias("pivot"))
        .select("group", "blocks", "pivot.*")
    )
    block_id = _assign_block("blocks")
    tile_row = F.lit(0)
    block_edges = _link_tiles(
        _assign_tiles(pivots, tile_row, _explode_blocks("blocks")),
        _assign_tiles(members, tile_row, block_id),
        matcher,
        among_followers=True,
    )
    stragglers = block_edges.filter((F.col("blocks") > 1) & ~F.col("reaches_pivot"))
    edges = block_edges
    if not stragglers.isEmpty():
        edges = edges.unionByName(_link_stragglers(large_groups, stragglers, matcher))
    return edges.filter(F.col("node") != F.col("parent")).select("node", "parent")


def _link_stragglers(
    large_groups: DataFrame, stragglers: DataFrame, matcher: Matcher
) -> DataFrame:
    flags = stragglers.select(
        "group", "node", F.lit(True).alias("straggles")
    ).distinct()
    flagged = null_safe_join(large_groups, flags, ["group", "node"])
    straggler_fraction = F.greatest(
        F.count("straggles") / F.count("*"),
        F.sum(F.when(F.col("straggles"), F.length("payload")))
        / F.sum(F.length("payload")),
    )
    tile_row_counts = flagged.groupBy("group").agg(
        F.ceil(F.max("blocks") * straggler_fraction).cast("int").alias("rows")
    )
    tiled = pin(
        null_safe_join(
            flagged, tile_row_counts.filter(F.col("rows") > 0), ["group"], "inner"
        )
    )
    return _link_tiles(
        _assign_tiles(
            tiled.filter("straggles"), _assign_block("rows"), _explode_blocks("blocks")
        ),
        _assign_tiles(tiled, _explode_blocks("rows"), _assign_block("blocks")),
        matcher,
        among_followers=False,
    )


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node", "payload"), F.col(block_count_col)).cast("int")


def _explode_blocks(block_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))


def _assign_tiles(
    members: DataFrame, tile_row: Column, tile_column: Column
) -> DataFrame:
    return members.select(
        "group",
        "blocks",
        tile_row.alias("row"),
        tile_column.alias("column"),
        "node",
        "payload",
    )


def _link_tiles(
    leaders: DataFrame, followers: DataFrame, matcher: Matcher, among_followers: bool
) -> DataFrame:
    """Compare leader-follower pairs per (group, row, column), or all pairs if ``among_followers``."""

    def link_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (group, n_blocks, _, _), tile in groupby(rows, itemgetter(0, 1, 2, 3)):
            nodes, payloads, is_follower = zip(*dict.fromkeys(row[4:] for row in tile))
            n_leaders = is_follower.count(False)
            roots = _find_components(
                matcher(payloads), len(nodes), None if among_followers else n_leaders
            )
            for member, root in enumerate(roots.tolist()):
                if root != member or n_blocks > 1:
                    yield group, n_blocks, nodes[member], nodes[root], root < n_leaders

    tiles = (
        leaders.withColumn("follows", F.lit(False))
        .unionByName(followers.withColumn("follows", F.lit(True)))
        .repartition("group", "row", "column")
        .sortWithinPartitions("group", "row", "column", "follows", "node")
    )
    return pin(map_rows(tiles, link_partition, _LINKS))


def _find_components(
    find_matches: Callable, n_members: int, n_leaders: int | None
) -> np.ndarray:
    """Return the lowest index in each member's connected component. If ``n_leaders`` is set, only
    compare the first ``n_leaders`` members against the rest."""
    roots = np.arange(n_members)
    for member in range(n_members - 1 if n_leaders is None else n_leaders):
        start = member + 1 if n_leaders is None else n_leaders
        candidates = start + np.flatnonzero(roots[start:] != roots[member])
        if len(candidates) and (matches := list(find_matches(member, candidates))):
            merge_mask = np.zeros(n_members, bool)
            merge_mask[roots[[member, *matches]]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return roots
