"""A self-join of documents by the Jaccard similarity of their word n-grams.

An LSH forest generates candidate pairs, and each pair is verified against its full shingle sets.
Documents in the same heavily populated trie node are assigned to the same blocks, so each text is
shuffled to a few tiles rather than once per candidate pair. Within a tile, all intersections are
computed by matrix multiplication. This also verifies pairs of a tile's candidates that the forest
missed, which further improves recall in dense clusters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from quadrel.llm import links
from quadrel.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_list,
    cast_id,
    parent_indices,
    text_of,
    with_computed_columns,
)
from quadrel.llm.hashing import build_shingle_sets, hash_tokens
from quadrel.llm.lsh_forest import LshForest
from quadrel.workspace import materialize, materialize_as_parquet

_CELLS_PER_PRODUCT = 1 << 21


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a similarity of at least ``threshold``.

    Texts are lower-cased and tokenised into runs of ASCII letters, digits and non-ASCII characters.
    A text shorter than ``width`` words forms a single shingle. A text with no words matches only identical
    texts, and null is treated as empty. Pairs below the threshold are never linked. A pair at the threshold
    is found with probability at least ``target_recall``, and the probability increases with similarity.

    A block holds about ``block_docs`` documents or ``block_bytes`` of text.
    """

    threshold: float = 0.8
    width: int = 5
    target_recall: float = 0.9999
    forest: LshForest = LshForest()
    block_docs: int = 1_024
    block_bytes: int = 2 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )

    def classes(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``n_links`` to other rows, and ``class_id``, the smallest id in its connected component.

        Every row is treated as a document, so duplicate rows link to each other. ``class_id`` is null only if
        every id in the component is null.
        """
        components = self._classify(docs, doc_id, text)
        return components.select(
            links.get_row_id("row").alias(doc_id),
            "n_links",
            links.get_row_id("class").alias("class_id"),
        )

    def deduplicate(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep exactly one row per connected component, the one with the smallest id, preserving all columns."""
        representatives = (
            self._classify(docs, doc_id, text).filter("row = class").select("row")
        )
        keyed_docs = docs.select(
            _row_key(doc_id, text).alias("row"), struct("*").alias("document")
        )
        return (
            keyed_docs.dropDuplicates(["row"])
            .join(representatives.distinct(), "row")
            .select("document.*")
        )

    def _classify(self, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
        rows = docs.select(
            _row_key(doc_id, text).alias("row"), text_of(text).alias("text")
        )
        sketch_schema = "content binary, signature binary, probe_step int"
        sketched = with_computed_columns(
            rows, self._sketch, [col("text")], sketch_schema, max_rows=2_048
        )
        sketches = materialize_as_parquet(
            sketched.withColumn("n_bytes", octet_length("text")).drop("text")
        )

        probes_by_step = dict(sketches.groupBy("probe_step").count().collect())
        prefix_lengths = self.forest.shorten(
            probes_by_step, self.threshold, self.target_recall
        )
        vertices = links.collapse_exact_duplicates(
            sketches, ["signature", "n_bytes"]
        ).drop("content")
        candidates = self._into_blocks(
            self.forest.shared_nodes(vertices, prefix_lengths)
        )
        texts = rows.withColumnRenamed("row", "vertex").dropDuplicates(["vertex"])
        tile_links = links.compare_tiles(candidates.join(texts, "vertex"), self._verify)
        return links.assign_components(sketches, tile_links)

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_hashes, offsets = hash_tokens(pc.utf8_lower(texts))
        has_no_tokens = np.diff(offsets) == 0
        if has_no_tokens.any():
            text_hashes = np.array(
                list(
                    map(xxh3_64_intdigest, to_bytes_list(texts.filter(has_no_tokens)))
                ),
                np.uint64,
            )
            token_hashes = np.insert(
                token_hashes, offsets[:-1][has_no_tokens], text_hashes
            )
            offsets = offsets + lengths_to_offsets(has_no_tokens)
        return build_shingle_sets(token_hashes, offsets, self.width)

    def _sketch(self, texts: pa.Array) -> tuple:
        shingles, offsets = self._shingles(texts)
        signatures, probe_steps = self.forest.signatures(
            shingles, offsets, self.threshold
        )
        content_hashes = list(
            map(xxh3_128_digest, to_bytes_list(to_binary_array(shingles, offsets)))
        )
        return (
            content_hashes,
            [signature.tobytes() for signature in signatures],
            probe_steps,
        )

    def _into_blocks(self, node_members: DataFrame) -> DataFrame:
        """Return each candidate with its ``nodes``, its ``block``, and ``partners``, the blocks sharing a node with that block."""
        home_node = F.max(struct("n_members", "node")).alias("home")
        by_vertex = node_members.groupBy("vertex", "copies", "n_bytes")
        candidates = materialize(
            by_vertex.agg(home_node, collect_list("node").alias("nodes"))
        )
        with_home_node = candidates.withColumn("node", col("home.node"))
        block_id = expr(
            "xxhash64(coalesce(host, node), pmod(xxhash64(vertex), coalesce(n_blocks, 1)))"
        )
        assignments = links.adaptive_join_side(self._hosts(candidates)).attach_to(
            with_home_node, ["node"], "vertex"
        )
        assignments = assignments.withColumn("block", block_id)

        block_nodes = assignments.select("block", explode("nodes").alias("node"))
        blocks_by_node = block_nodes.groupBy("node").agg(
            collect_set("block").alias("blocks"), count("*").alias("n_members")
        )
        adjacent_blocks = blocks_by_node.filter("n_members > 1").selectExpr(
            "explode(blocks) AS block", "sort_array(blocks) AS met"
        )
        partners = adjacent_blocks.groupBy("block").agg(
            array_distinct(flatten(collect_set("met"))).alias("partners")
        )
        return assignments.join(partners, "block").select(
            "vertex", "copies", "nodes", "block", "partners"
        )

    def _hosts(self, candidates: DataFrame) -> DataFrame:
        """Return the home nodes that are merged or split, each with its ``host`` node and the host's ``n_blocks``.

        A candidate's ``home`` is its node with the most members. A home node that would fill less than half a
        block is merged into the largest home node among its members, because every small block adds a tile
        for each of its partners.
        """
        load = greatest(col("n_bytes") / self.block_bytes, lit(1 / self.block_docs))
        by_node = candidates.select(
            "home", load.alias("load"), explode("nodes").alias("node")
        ).groupBy("node")
        node_loads = by_node.agg(
            expr("sum(load) FILTER (WHERE node = home.node) AS load"),
            F.max("home").alias("best"),
        )
        with_host = node_loads.filter("load IS NOT NULL").withColumn(
            "host", expr("if(load < 0.5, best.node, node)")
        )
        block_counts = with_host.selectExpr(
            "node", "host", "ceil(sum(load) OVER (PARTITION BY host)) AS n_blocks"
        )
        return block_counts.filter("host != node OR n_blocks > 1")

    def _verify(
        self, tile: pa.RecordBatch, left: slice, right: slice
    ) -> list[links.Pairs]:
        nodes = tile["nodes"].flatten().to_numpy()
        node_offsets = tile["nodes"].offsets.to_numpy()
        is_candidate = (
            _count_intersections(nodes, node_offsets - node_offsets[0], left, right) > 0
        )
        if left == right:
            is_candidate = np.triu(is_candidate, 1)
        has_candidate = np.zeros(len(tile), bool)
        has_candidate[left] = is_candidate.any(axis=1)
        has_candidate[right] |= is_candidate.any(axis=0)
        shingles, offsets = self._shingles(pc.if_else(has_candidate, tile["text"], ""))
        intersections = _count_intersections(shingles, offsets, left, right)
        sizes = np.diff(offsets)
        similarities = intersections / (
            sizes[left, None] + sizes[None, right] - intersections
        )
        left_indices, right_indices = np.nonzero(
            (similarities >= self.threshold)
            & has_candidate[left, None]
            & has_candidate[None, right]
        )
        return [(left_indices + left.start, right_indices + right.start)]


def _row_key(doc_id: str, text: str) -> Column:
    return links.make_vertex(cast_id(doc_id), xxhash64(text_of(text)))


def _count_intersections(
    elements: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the intersection size of each set in ``left`` with every other set in ``right``."""
    order = np.argsort(elements)
    is_duplicate = np.concatenate([[False], np.diff(elements[order]) == 0, [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    rows = parent_indices(offsets)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    n_sets = len(offsets) - 1
    n_columns = int(columns.max(initial=-1)) + 1
    counts = np.zeros((left.stop - left.start, right.stop - right.start))
    chunk_size = max(1, _CELLS_PER_PRODUCT // n_sets)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((n_sets, min(chunk_size, n_columns - start)), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        counts += incidence[left] @ incidence[right].T
    return counts
