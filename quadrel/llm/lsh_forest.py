"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), with its tries stored as one sorted table.

Each tree labels a set with a sequence of MinHash values. Sorting the table by tree and label gives the
leaf order of the tries, and a trie node is a run of rows with a common prefix. Two sets are
candidates if they share a node. Matching starts from the full labels, and the prefixes are shortened,
one tree at a time, until the target recall is reached.

Recall is measured on the corpus itself. Every set gets a *probe*: a random subset that just meets the
similarity threshold, making it the hardest kind of match to find. Shortening stops at the first step
where both the empirical recall on the probes and the theoretical recall reach the target.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, lpad, substring, unhex

from quadrel.llm.batches import flatten_bytes, map_batches
from quadrel.llm.hashing import extend, mix64

_SYMBOL_DTYPE = np.dtype(">u2")


@dataclass(frozen=True)
class LshForest:
    """A forest of ``trees`` tries whose labels consist of ``depth`` MinHash values."""

    trees: int = 32
    depth: int = 8
    seed: int = 0

    def signatures(
        self, shingles: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the MinHash signature of each sorted, non-empty set and the shortening step that finds its probe."""
        elements = (shingles >> 32).astype(np.uint32)
        multipliers = (
            mix64(
                np.arange(self.trees * self.depth, dtype=np.uint64) + (self.seed << 32)
            ).astype(np.uint32)
            | 1
        )
        min_hashes = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
        permuted = np.empty_like(elements)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), offsets[:-1], out=row
            )
        selected_elements = min_hashes.T * _modular_inverses(multipliers)
        # A probe consists of a set's smallest elements. Their MinHash values match when the selected element is in the probe.
        probe_sizes = (
            np.ceil(threshold * np.diff(offsets) - 1e-9).astype(np.int64).clip(min=1)
        )
        matches = (
            selected_elements <= elements[offsets[:-1] + probe_sizes - 1, None]
        ).reshape(-1, self.trees, self.depth)
        suffix_lengths = self.depth - np.logical_and.accumulate(matches, axis=2).sum(
            axis=2
        )
        probe_steps = (
            ((suffix_lengths - 1) * self.trees + np.arange(1, self.trees + 1))
            .min(axis=1)
            .clip(min=0)
        )
        return selected_elements.astype(_SYMBOL_DTYPE, order="C"), probe_steps

    def shorten(
        self, probes_by_step: Mapping[int, int], threshold: float, target_recall: float
    ) -> np.ndarray:
        """Return each tree's prefix length after the fewest shortening steps needed to reach the target recall."""
        prefix_lengths = np.full(self.trees, self.depth)
        n_found = 0
        n_probes = sum(probes_by_step.values())
        last_step = self.trees * (self.depth - 1)
        for step in range(last_step + 1):
            n_found += probes_by_step.get(step, 0)
            theoretical_recall = 1 - np.prod(1 - threshold**prefix_lengths)
            if theoretical_recall >= target_recall and (
                n_found >= target_recall * n_probes or step == last_step
            ):
                return prefix_lengths
            prefix_lengths[step % self.trees] -= 1
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {target_recall} at a similarity of {threshold}"
        )

    def shared_nodes(
        self, vertices: DataFrame, prefix_lengths: np.ndarray
    ) -> DataFrame:
        """Expand the ``signature`` of each ``vertex`` into one row per ``node`` that it may share with another vertex.

        Range partitioning splits the sorted tries evenly, regardless of skew in node sizes. As a result,
        ``n_members`` is a lower bound, and nodes at a batch boundary are emitted even if they appear to have one member.
        """
        depth = self.depth
        label_bytes = self.depth * _SYMBOL_DTYPE.itemsize
        passthrough_schema = vertices.drop("signature").schema
        leaves = vertices.select(
            "*", explode(lit(list(range(self.trees)))).alias("tree")
        )
        label = substring("signature", col("tree") * label_bytes + 1, label_bytes)
        paths = leaves.select(
            concat(unhex(lpad(F.hex("tree"), 4, "0")), label).alias("path"),
            *passthrough_schema.names,
        )

        def find_shared_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in filter(len, batches):
                symbols = (
                    flatten_bytes(batch["path"])[0]
                    .view(_SYMBOL_DTYPE)
                    .reshape(-1, 1 + depth)
                    .astype(np.uint64)
                )
                prefixes = symbols * (
                    np.arange(1 + depth) <= prefix_lengths[symbols[:, 0]][:, None]
                )
                run_ids = np.cumsum(
                    np.concatenate(
                        [[False], (prefixes[1:] != prefixes[:-1]).any(axis=1)]
                    )
                )
                n_members = np.bincount(run_ids)[run_ids]
                shared_indices = np.flatnonzero(
                    (n_members > 1) | (run_ids == 0) | (run_ids == run_ids[-1])
                )
                node_ids = np.zeros(len(shared_indices), np.uint64)
                for column in prefixes[shared_indices].T:
                    node_ids = mix64(extend(node_ids, column))
                yield node_ids.view(np.int64), n_members[shared_indices], *batch.take(
                    shared_indices
                ).columns[1:]

        sorted_paths = paths.repartitionByRange("path", "vertex").sortWithinPartitions(
            "path"
        )
        return map_batches(
            sorted_paths,
            find_shared_nodes,
            f"node long, n_members long, {passthrough_schema.toDDL()}",
        )


def _modular_inverses(odd_values: np.ndarray) -> np.ndarray:
    """Compute multiplicative inverses modulo 2**32. Each Newton step doubles the number of correct bits."""
    inverses = odd_values.copy()
    for _ in range(4):
        inverses *= 2 - odd_values * inverses
    return inverses
