"""Link 64-bit fingerprints within a Hamming distance, using a hierarchical index in Gray order.

Neighbours in Gray order share most of their leading bits. Each index node covers consecutive
fingerprints and stores their common bits: ``ones`` are set in all of them, and ``zeros`` in none.
Bits that are ones in one node and zeros in another give a lower bound on the distance between
their fingerprints. The bound tightens at each level, and the node pair is pruned once it exceeds
the maximum distance (Tang et al., 2015). Levels above the pages are traversed with joins; levels
within a pair of pages are traversed by a single task.

A tree prunes little until the shared prefix is longer than the maximum distance. The bits are
therefore split into blocks, some of which must match in any two close fingerprints. One tree is
built per combination of such blocks; it sorts on them first and requires them to match exactly.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import run_start_mask
from starloom.llm.execution import ColumnBatch, map_batches, store

_UPPER_FAN_OUT = 32
_LOWER_FAN_OUT = 4
# Use enough trees that at most this many pages are expected to share the same leading blocks.
_PAGES_PER_PREFIX = 16
_LINKS_PER_TASK = 500_000
_LINK_SCHEMA = "fingerprint bigint, linked bigint"


@dataclass(frozen=True)
class _BlockPermutation:
    """A permutation of blocks (bit ranges) whose first ``leading`` blocks must match exactly."""

    blocks: tuple[range, ...]
    leading: int

    @property
    def leading_bits(self) -> int:
        return sum(map(len, self.blocks[: self.leading]))

    @property
    def leading_mask(self) -> int:
        """Signed bitmask that selects the leading blocks of a permuted fingerprint."""
        return -1 << (64 - self.leading_bits)

    def arrange(self, fingerprint: Column) -> Column:
        parts, remaining_bits = [], 64
        for block in self.blocks:
            left_aligned = F.shiftleft(fingerprint, 64 - block.stop)
            remaining_bits -= len(block)
            parts.append(
                F.shiftleft(
                    F.shiftrightunsigned(left_aligned, 64 - len(block)), remaining_bits
                )
            )
        return reduce(lambda left, right: left.bitwiseOR(right), parts)


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, page_size: int = 1024
) -> DataFrame:
    """Return links with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and have a distinct ``fingerprint`` in each row. Close
    pairs are reduced locally to star graphs to avoid emitting every pair in a dense cluster.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(f"max_distance must lie between 0 and 31, not {max_distance}")
    trees = _trees(fingerprints.count() / page_size, max_distance)
    pages = store(_build_pages(fingerprints, trees, page_size))
    pairs = _find_candidate_page_pairs(pages, trees, max_distance)
    search = partial(_search_pages, trees=trees, max_distance=max_distance)
    links = store(map_batches(pairs, search, _LINK_SCHEMA))
    # Several trees find each cluster. Merging their star graphs saves connected-components passes.
    partitioned_links = links.repartition(
        links.count() // _LINKS_PER_TASK + 1, "fingerprint"
    )
    return map_batches(partitioned_links, _merge_components, _LINK_SCHEMA)


def _trees(page_count: float, max_distance: int) -> list[_BlockPermutation]:
    """Return one block permutation per index tree.

    Close fingerprints match in at least ``n`` of ``max_distance + n`` blocks. Every choice of
    ``n`` finds the same pairs.
    """
    for num_matching in range(1, 5):
        num_blocks = max_distance + num_matching
        blocks = [
            range(64 * i // num_blocks, 64 * (i + 1) // num_blocks)
            for i in range(num_blocks)
        ]
        if page_count <= _PAGES_PER_PREFIX << (num_matching * (64 // num_blocks)):
            break
    return [
        _BlockPermutation(
            (*prefix, *(block for block in blocks if block not in prefix)), num_matching
        )
        for prefix in combinations(blocks, num_matching)
    ]


def _build_pages(
    fingerprints: DataFrame, trees: list[_BlockPermutation], page_size: int
) -> DataFrame:
    permuted = F.array([tree.arrange(F.col("fingerprint")) for tree in trees])
    entries = fingerprints.select(
        "fingerprint", F.posexplode(permuted).alias("tree", "code")
    )
    entries = entries.withColumn("rank", F.col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        entries = entries.withColumn("rank", prefix_xor)
    gray_order = "tree", F.col("rank").bitwiseXOR(F.lit(-1 << 63))
    entries = entries.repartitionByRange(*gray_order).sortWithinPartitions(*gray_order)
    return map_batches(
        entries.drop("rank"),
        partial(_split_into_pages, page_size=page_size),
        "tree int, place bigint, ones bigint, zeros bigint,"
        " codes array<bigint>, fingerprints array<bigint>",
    ).withColumn("part", F.spark_partition_id().cast("long"))


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[ColumnBatch]:
    page_indices = count()
    for batch in filter(len, batches):
        trees = batch["tree"].to_numpy()
        codes = batch["code"].to_numpy()
        is_page_start = run_start_mask(trees)
        is_page_start[::page_size] = True
        starts = np.flatnonzero(is_page_start)
        offsets = pa.array(np.append(starts, len(batch)), pa.int32())
        yield {
            "tree": trees[starts],
            "place": [next(page_indices) for _ in starts],
            "ones": np.bitwise_and.reduceat(codes, starts),
            "zeros": np.bitwise_and.reduceat(~codes, starts),
            "codes": pa.ListArray.from_arrays(offsets, batch["code"]),
            "fingerprints": pa.ListArray.from_arrays(offsets, batch["fingerprint"]),
        }


def _find_candidate_page_pairs(
    pages: DataFrame, trees: list[_BlockPermutation], max_distance: int
) -> DataFrame:
    """Traverse the trees top-down and return the contents of the page pairs that are not pruned."""
    max_partition_id, max_page_index = (
        pages.agg(F.max("part"), F.max("place")).fillna(0).first()
    )
    pages = pages.withColumn(
        "page", F.col("part") * (max_page_index + 1) + F.col("place")
    )
    widths = [1]
    while widths[-1] < (max_partition_id + 1) * (max_page_index + 1):
        widths.append(widths[-1] * _UPPER_FAN_OUT)

    masks = F.array([F.lit(tree.leading_mask).cast("long") for tree in trees])
    diff_bits = F.expr("(a.ones & b.zeros) | (a.zeros & b.ones)")
    is_candidate = (F.bit_count(diff_bits) <= max_distance) & (
        diff_bits.bitwiseAND(masks[F.col("tree")]) == 0
    )
    common_bits = F.struct(
        "node", F.bit_and("ones").alias("ones"), F.bit_and("zeros").alias("zeros")
    )
    root = F.lit(0).cast("long")
    pairs = pages.select("tree", root.alias("first"), root.alias("second")).distinct()
    for parent_width, width in pairwise(reversed(widths)):
        parent = F.expr(f"page div {parent_width}")
        node = F.expr(f"page div {width} AS node")
        children = pages.select("tree", parent.alias("parent"), node, "ones", "zeros")
        children = (
            children.groupBy("tree", "parent", "node").agg(common_bits).drop("node")
        )
        pairs = (
            _join_node_payloads(pairs, children)
            .where(F.expr("a.node <= b.node") & is_candidate)
            .selectExpr("tree", "a.node AS first", "b.node AS second")
        )
    return _join_node_payloads(
        pairs, pages.select("tree", "page", F.struct("codes", "fingerprints"))
    )


def _join_node_payloads(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each pair to its payloads ``a`` and ``b`` from ``nodes`` (tree, node, payload)."""
    with_first = pairs.join(nodes.toDF("tree", "first", "a"), ["tree", "first"])
    return with_first.join(nodes.toDF("tree", "second", "b"), ["tree", "second"])


def _search_pages(
    batches: Iterator[pa.RecordBatch], trees: list[_BlockPermutation], max_distance: int
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for tree, *pages in zip(batch["tree"].to_pylist(), batch["a"], batch["b"]):
            codes = [page["codes"].values.to_numpy() for page in pages]
            match_indices = _find_close_pairs(
                *codes, trees[tree].leading_mask, max_distance
            )
            fingerprints = [page["fingerprints"].values.to_numpy() for page in pages]
            if len(match_indices[0]):
                yield _link_to_component_roots(
                    *map(operator.getitem, fingerprints, match_indices)
                )


def _build_tree_levels(codes: np.ndarray, height: int) -> list[np.ndarray]:
    """Return the common ones and zeros of a page's nodes per level, from the root's children down."""
    levels = [np.stack([codes, ~codes])]
    for _ in range(height - 1):
        starts = np.arange(0, levels[-1].shape[1], _LOWER_FAN_OUT)
        levels.append(np.bitwise_and.reduceat(levels[-1], starts, axis=1))
    return levels[::-1]


def _find_close_pairs(
    first: np.ndarray, second: np.ndarray, leading_mask: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-page indices of code pairs within ``max_distance`` whose leading blocks match."""
    height = math.ceil(math.log(max(len(first), len(second)) + 1, _LOWER_FAN_OUT))
    left_child, right_child = np.divmod(np.arange(_LOWER_FAN_OUT**2), _LOWER_FAN_OUT)
    left = right = np.zeros(1, np.int64)
    for (left_ones, left_zeros), (right_ones, right_zeros) in zip(
        _build_tree_levels(first, height), _build_tree_levels(second, height)
    ):
        left = np.add.outer(left * _LOWER_FAN_OUT, left_child).ravel()
        right = np.add.outer(right * _LOWER_FAN_OUT, right_child).ravel()
        in_bounds = (left < len(left_ones)) & (right < len(right_ones))
        left, right = left[in_bounds], right[in_bounds]
        diff_bits = (left_ones[left] & right_zeros[right]) | (
            left_zeros[left] & right_ones[right]
        )
        within_distance = np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        is_candidate = within_distance & (diff_bits & leading_mask == 0)
        left = left[is_candidate]
        right = right[is_candidate]
    return left, right


def _merge_components(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    if buffered_batches := list(batches):
        links = pa.Table.from_batches(buffered_batches)
        yield _link_to_component_roots(
            links["fingerprint"].to_numpy(), links["linked"].to_numpy()
        )


def _link_to_component_roots(left: np.ndarray, right: np.ndarray) -> ColumnBatch:
    """Return one link from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = nodes != nodes[roots]
    return {"fingerprint": nodes[is_leaf], "linked": nodes[roots[is_leaf]]}
