"""Near-duplicate embedding detection using lattice LSH and exact cosine similarity.

Identical vectors are deduplicated first. Similarities within an LSH cell are computed with one
matrix product, and each task emits only a link count and a representative per vector, never the
pairs. Hash tables are processed sequentially, so adding tables increases runtime but not disk use.

An oversized cell usually contains near-duplicates of one vector. Vectors within half the threshold
angle of a leader are guaranteed to link to each other, so links in such a *clique* are counted
without pairwise comparison. The rest of the cell is split into blocks, and the block pairs (tiles)
are distributed across tasks.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    max_by,
    nanvl,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from starcast.functions.numbers import dot_product
from starcast.llm.components import connected_components, label_components
from starcast.llm.lattice import LatticeHash
from starcast.llm.tables import working_tables
from starcast.llm.tasks import map_batches, map_groups
from starcast.operators.joins import lookup_join
from starcast.storage.scratch import WorkingTables

MIN_COSINE = 0.93
RECALL = 0.999
BLOCK_SIZE = 512

_ROUNDING_MARGIN = 1e-9

# Composite key of two hashes of (label, embedding) that identifies each distinct vector.
_POINT_KEY = ["point", "point_check"]


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates in a DataFrame of `vec_id`, `embedding` and `label`.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row. `component_id` is the
    minimum id in the connected component, and `kept` is true for the vector with that id.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity
    is at least `min_cosine`. A pair exactly at the threshold is found with probability `recall`,
    and more similar pairs with higher probability.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros
    or contains a null or non-finite element. Duplicate rows link to each other.
    """
    hashes = (xxhash64(lit(name), "label", "embedding") for name in _POINT_KEY)
    keyed_df = embeddings.select(
        col("vec_id").cast("bigint"),
        *(value.alias(name) for name, value in zip(_POINT_KEY, hashes)),
        xxhash64("label", array_size("embedding")).alias("scope"),
        "embedding",
        coalesce(_is_valid_embedding(), lit(False)).alias("comparable"),
    )
    by_vector = keyed_df.filter("comparable").groupBy(*_POINT_KEY, "scope", "embedding")
    with working_tables(embeddings.sparkSession) as tables:
        points = by_vector.agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
        points = tables.write(points, "points")
        max_scope_size = (
            points.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
        )
        lattice = LatticeHash.plan(
            min_cosine, recall, max_scope_size, block_size // 2, seed
        )
        hashed_df = tables.write(_with_lsh_cells(points, lattice), "cells")
        tables.release(points)

        leaders = tables.write(_select_leaders(hashed_df, block_size), "leaders")
        find_neighbors = partial(
            _filter_near_leaders, leaders=leaders, min_cosine=min_cosine
        )
        leader_neighbors = _map_hash_tables(hashed_df, lattice, find_neighbors, tables)
        cliques_df = tables.write(
            _assign_cliques(hashed_df, leader_neighbors), "cliques"
        )
        tables.release(hashed_df)

        blocks = tables.write(_plan_blocks(cliques_df, leaders, block_size), "blocks")
        find_links = partial(
            _find_inter_clique_links, blocks=blocks, min_cosine=min_cosine
        )
        inter_clique_links = _map_hash_tables(cliques_df, lattice, find_links, tables)
        links = inter_clique_links.union(
            tables.write(_count_intra_clique_links(cliques_df, tables), "counted")
        )

        link_counts = links.groupBy("node", "point").agg(
            F.sum("n_links").alias("n_links")
        )
        components = connected_components(links.select("node", "reached"))
        joined_df = cliques_df.join(link_counts, ["node", "point"], "left").join(
            components, "node", "left"
        )
        clusters = joined_df.select(
            *_POINT_KEY,
            lit(True).alias("comparable"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "node").alias("component_id"),
        )
        clusters = tables.keep(
            tables.write(clusters.filter(col("n_links") > 0), "classes")
        )

    component_id = coalesce("component_id", "vec_id")
    return lookup_join(
        keyed_df.drop("scope", "embedding"), clusters, [*_POINT_KEY, "comparable"]
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists("embedding", lambda x: x != 0)
    return col("vec_id").isNotNull() & col("label").isNotNull() & is_finite & is_nonzero


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, scaling by its largest magnitude first to avoid over- or underflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def _with_lsh_cells(points: DataFrame, lattice: LatticeHash) -> DataFrame:
    passthrough_df = points.select("node", *_POINT_KEY, "copies", "embedding")

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                group = batch.filter(dims == dim)
                normalized = _normalize_rows(
                    group["embedding"].flatten().to_numpy().reshape(-1, dim)
                )
                cells = lattice.cells(normalized, group["scope"].to_numpy())
                offsets = np.arange(len(cells) + 1) * cells.shape[1]
                yield [
                    *group.columns[:-1],
                    pa.ListArray.from_arrays(offsets, cells.ravel()),
                ]

    fields = ", ".join(f"{name} {dtype}" for name, dtype in passthrough_df.dtypes)
    input_df = points.select(*passthrough_df.columns, "scope")
    return map_batches(input_df, assign_cells, f"{fields}, cells array<bigint>")


def _map_hash_tables(
    hashed_df: DataFrame,
    lattice: LatticeHash,
    transform: Callable[[DataFrame], DataFrame],
    tables: WorkingTables,
) -> DataFrame:
    """Apply `transform` to each hash table's cell members sequentially and union the results."""
    results = []
    for table_idx in range(lattice.tables):
        cells = F.slice("cells", table_idx * lattice.probes + 1, lattice.probes)
        results.append(
            tables.write(
                transform(_explode_cells(hashed_df, cells)), f"hash-table-{table_idx}"
            )
        )
    return reduce(DataFrame.union, results)


def _explode_cells(hashed_df: DataFrame, cells: Column | str = "cells") -> DataFrame:
    return hashed_df.withColumn("cell", explode(cells))


def _select_leaders(hashed_df: DataFrame, block_size: int) -> DataFrame:
    """Select one vector from each oversized cell as the `centre` of a `clique`."""
    by_cell = _explode_cells(hashed_df).groupBy("cell")
    cell_stats = by_cell.agg(count("*").alias("size"), F.min("point").alias("point"))
    leaders = cell_stats.filter(col("size") > block_size).join(hashed_df, "point")
    return leaders.selectExpr("cell", "point AS clique", "embedding AS centre")


def _filter_near_leaders(
    members: DataFrame, leaders: DataFrame, min_cosine: float
) -> DataFrame:
    """Return members within half the threshold angle of their cell's leader, with its `clique`."""
    vector, centre = (
        col(name).cast("array<double>") for name in ("embedding", "centre")
    )
    norm_product = sqrt(dot_product(vector, vector)) * sqrt(dot_product(centre, centre))
    cosine = nanvl(try_divide(dot_product(vector, centre), norm_product), lit(0.0))
    is_close = cosine >= math.cos(math.acos(min_cosine) / 2) + _ROUNDING_MARGIN
    joined_df = lookup_join(members, leaders, "cell", "inner")
    return joined_df.filter(is_close).select("node", "point", "clique")


def _assign_cliques(hashed_df: DataFrame, leader_neighbors: DataFrame) -> DataFrame:
    """Assign each vector to a nearby leader's clique, or to its own if there is none.

    Taking the minimum clique id makes near-duplicates choose the same leader.
    """
    assignments = leader_neighbors.groupBy("node", "point").agg(
        F.min("clique").alias("clique")
    )
    cliques_df = hashed_df.join(assignments, ["node", "point"], "left")
    return cliques_df.withColumn("clique", coalesce("clique", "point"))


def _count_intra_clique_links(
    cliques_df: DataFrame, tables: WorkingTables
) -> DataFrame:
    """Return each vector's `n_links` in its clique, with the clique's minimum node as `reached`."""
    totals = cliques_df.groupBy("clique").agg(
        count("*").alias("size"),
        F.sum("copies").alias("total"),
        F.min("node").alias("reached"),
    )
    totals = tables.write(totals.filter(col("size") > 1), "clique-totals")
    joined_df = lookup_join(cliques_df, totals, "clique", "inner")
    return joined_df.selectExpr("point", "node", "total - copies AS n_links", "reached")


def _find_inter_clique_links(
    members: DataFrame, blocks: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each vector's per-tile `n_links` to other cliques and a connected node (`reached`)."""
    return map_groups(
        _in_tiles(lookup_join(members, blocks, "cell")),
        ["cell", "low_block", "high_block"],
        ["node"],
        partial(_compare_tile, min_cosine=min_cosine),
        "point bigint, node bigint, n_links bigint, reached bigint",
    )


def _plan_blocks(cliques_df: DataFrame, leaders: DataFrame, size: int) -> DataFrame:
    """Return each oversized cell's largest clique and the block counts for it and the remainder."""
    oversized_df = lookup_join(
        _explode_cells(cliques_df), leaders.select("cell"), "cell", "left_semi"
    )
    clique_sizes = oversized_df.groupBy("cell", "clique").count()
    return clique_sizes.groupBy("cell").agg(
        max_by("clique", "count").alias("main_clique"),
        ceil(F.max("count") / size).alias("main_blocks"),
        ceil((F.sum("count") - F.max("count")) / size).alias("other_blocks"),
    )


def _in_tiles(members: DataFrame) -> DataFrame:
    """Replicate each vector to every pair involving its block, except within the main clique."""
    members = members.fillna({"main_blocks": 0, "other_blocks": 1})
    in_main = col("clique") == col("main_clique")
    n_main = col("main_blocks")
    n_other = col("other_blocks")
    block = when(in_main, n_other + pmod("point", n_main)).otherwise(
        pmod("point", n_other)
    )
    n_tiles = when(in_main, n_other).otherwise(n_other + n_main)
    tiled_df = members.filter(n_tiles > 0).withColumn(
        "other", explode(sequence(lit(0), n_tiles - 1))
    )
    return tiled_df.select(
        "cell",
        least(block, "other").alias("low_block"),
        greatest(block, "other").alias("high_block"),
        block.alias("block"),
        *("clique", "node", "point", "copies", "embedding", "cells"),
    )


def _compare_tile(
    tile: tuple, members: list[tuple], min_cosine: float
) -> Iterator[tuple]:
    """Yield the link count and minimum connected node for each linked vector in the tile."""
    if len(members) < 2:
        return
    cell, low_block, high_block = tile
    blocks, cliques, nodes, points, copies, vectors, cells = map(
        np.array, zip(*members)
    )
    normalized = _normalize_rows(vectors)
    adjacency = np.triu(normalized @ normalized.T >= min_cosine, 1) & (
        cliques[:, None] != cliques
    )
    if low_block != high_block:
        adjacency &= blocks[:, None] != blocks
    if not adjacency.any():
        return
    adjacency &= ~_collides_in_earlier_cell(cells, cell)
    roots = nodes[label_components(len(nodes), *np.nonzero(adjacency))]
    counts = (adjacency | adjacency.T) @ copies
    yield from zip(
        *(column[counts > 0].tolist() for column in (points, nodes, counts, roots))
    )


def _collides_in_earlier_cell(cells: np.ndarray, cell: int) -> np.ndarray:
    """Flag pairs that also collide in a cell with a lower id, so each pair is counted only once."""
    member_idx, _ = indices = np.nonzero(cells < cell)
    _, inverse, counts = np.unique(
        cells[indices], return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    incidence = np.zeros((len(cells), np.count_nonzero(counts > 1)), np.float32)
    incidence[member_idx[is_shared], np.cumsum(counts > 1)[inverse[is_shared]] - 1] = 1
    return incidence @ incidence.T > 0
