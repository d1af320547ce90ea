"""Pairwise comparison within groups too large for one task, split into tiles (pairs of blocks)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEY = ["low_block", "high_block"]


def replicate_to_tiles(
    members: DataFrame, num_blocks: Column, num_active_blocks: Column
) -> DataFrame:
    """Replicate each row to every tile that includes its `block`, adding the `TILE_KEY` columns.

    A group's first `num_active_blocks` blocks are paired with all `num_blocks`; the rest aren't paired with each other.
    """
    num_partners = F.when(F.col("block") < num_active_blocks, num_blocks).otherwise(
        num_active_blocks
    )
    paired = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    return paired.withColumns(
        {
            "low_block": F.least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
    )


def split_tile_blocks(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks. They are identical when a block is paired with itself."""
    block_ids = tile["block"].to_numpy()
    return tuple(
        np.flatnonzero(block_ids == tile[key_col][0].as_py()) for key_col in TILE_KEY
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each node to the lowest node in its connected component, so that a tile emits at most one edge per node."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
