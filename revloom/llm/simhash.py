"""Near-duplicate detection using SimHash fingerprints bucketed by the anchors of a covering code.

Fingerprints are deduplicated, then replicated to nearby anchors. Each task compares an anchor's replicas
with the few fingerprints that have it as their home anchor. Tasks emit a spanning forest instead of all
pairs, and connected components over those forests give the clusters. No pair within the distance is missed.
"""

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from revloom.llm import covering
from revloom.llm.arrays import run_offsets
from revloom.llm.batches import Columns, map_batches, apply_text_udf
from revloom.operators.graph import connected_components
from revloom.operators.joins import salted_join
from revloom.sources.scratch import materialize, materialize_with_count

HASH_SEED = 42
MAX_ANCHOR_SIZE = 1_024

_FINGERPRINT_BATCH_SIZE = 2_048
_COMPARISON_BATCH_SIZE = 1 << 18
_EDGE_BATCH_SIZE = 1 << 19


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the unsigned fingerprint, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is
    treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), "little")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_anchor_size: int = MAX_ANCHOR_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the minimum id in its cluster).

    Fingerprints within Hamming distance ``max_distance`` are clustered transitively. Texts are never
    truncated. Null and blank texts have fingerprint 0 and are clustered like any other. Duplicate
    input rows produce duplicate output rows, and rows with a null id are dropped. Other columns are
    ignored regardless of name. Empty input returns no rows.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return [
            np.array(
                [simhash(text, shingle_words) for text in texts.to_pylist()], np.uint64
            ).view(np.int64)
        ]

    fingerprint_col = apply_text_udf(
        docs.sparkSession, compute_fingerprints, "bits long"
    )["bits"].alias("fingerprint")
    doc_fingerprints, row_count = materialize_with_count(
        docs.filter(F.col("doc_id").isNotNull()).select("doc_id", fingerprint_col),
        "simhash",
    )
    clusters = cluster_fingerprints(doc_fingerprints, max_distance, max_anchor_size)
    return salted_join(
        doc_fingerprints, clusters, ["fingerprint"], row_count=row_count
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one unmodified row per ``find_near_duplicates`` cluster, choosing the minimum id."""
    clusters = find_near_duplicates(docs, shingle_words, max_distance)
    canonical_ids = clusters.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    canonical_rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        canonical_rows.withColumn("repeat", row_number)
        .filter(F.col("repeat") == 1)
        .select("row.*")
    )


def cluster_fingerprints(
    doc_fingerprints: DataFrame,
    max_distance: int,
    max_anchor_size: int = MAX_ANCHOR_SIZE,
) -> DataFrame:
    """Assign a ``component_id`` to each distinct ``fingerprint``. Input rows must also have a ``doc_id``.

    Anchors with more than ``max_anchor_size`` home fingerprints are split, which does not affect the result.
    """
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").cast("long").alias("node")
        ),
        "nodes",
    )
    hot_anchors = doc_fingerprints.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(nodes, max_anchor_size)
    )
    replicas = map_batches(
        nodes,
        lambda batches: _replicate_fingerprints(
            batches, max_distance, hot_anchors.value
        ),
        "seat long, fingerprint long, node long",
    )
    by_anchor = replicas.repartition(F.shiftright("seat", 1)).sortWithinPartitions(
        "seat"
    )
    edges = map_batches(
        by_anchor,
        lambda batches: _reduce_to_spanning_forests(
            _find_near_pairs(batches, max_distance)
        ),
        "one long, other long",
    )
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _find_hot_anchors(nodes: DataFrame, max_anchor_size: int) -> np.ndarray:
    """Return the sorted anchors to split. The covering code caps these at about 2^24 (64 MB) for any corpus size."""

    def compute_home_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                [anchors]
                for anchors in covering.splittable_home_anchors(
                    _fingerprints_as_uint64(batch)
                )
            )

    anchor_sizes = (
        map_batches(nodes.select("fingerprint"), compute_home_anchors, "anchor int")
        .groupBy("anchor")
        .count()
    )
    hot_anchors = anchor_sizes.filter(F.col("count") > max_anchor_size).select("anchor")
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy())


def _replicate_fingerprints(
    batches: Iterator[pa.RecordBatch], max_distance: int, hot_anchors: np.ndarray
) -> Iterator[Columns]:
    """Replicate fingerprints to anchors. ``seat`` packs the anchor with a low bit that sorts home fingerprints first."""
    for batch in batches:
        for start in range(0, len(batch), _FINGERPRINT_BATCH_SIZE):
            chunk = batch.slice(start, _FINGERPRINT_BATCH_SIZE)
            for replicas in covering.replicate_to_anchors(
                _fingerprints_as_uint64(chunk), max_distance, hot_anchors
            ):
                sort_keys = replicas.anchor << 1 | ~replicas.resident
                yield sort_keys, chunk["fingerprint"].take(replicas.source), chunk[
                    "node"
                ].take(replicas.source)


def _find_near_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Probe each anchor's home fingerprints (the build side) with its replicas. Only the build side is buffered."""
    current_anchor = None
    for batch in batches:
        sort_keys = batch["seat"].to_numpy()
        fingerprints = _fingerprints_as_uint64(batch)
        nodes = batch["node"].to_numpy()
        for start, stop in pairwise(run_offsets(sort_keys).tolist()):
            anchor, is_probe_only = divmod(int(sort_keys[start]), 2)
            if anchor != current_anchor:
                current_anchor = anchor
                build_fingerprints = fingerprints[:0]
                build_nodes = nodes[:0]
            if not is_probe_only:
                build_fingerprints = np.concatenate(
                    [build_fingerprints, fingerprints[start:stop]]
                )
                build_nodes = np.concatenate([build_nodes, nodes[start:stop]])
            yield from _hamming_matches(
                fingerprints[start:stop],
                nodes[start:stop],
                build_fingerprints,
                build_nodes,
                max_distance,
            )


def _hamming_matches(
    probe_fingerprints: np.ndarray,
    probe_nodes: np.ndarray,
    build_fingerprints: np.ndarray,
    build_nodes: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    step = max(1, _COMPARISON_BATCH_SIZE // len(probe_fingerprints))
    for start in range(0, len(build_nodes), step):
        is_match = (
            np.bitwise_count(
                build_fingerprints[start : start + step, None] ^ probe_fingerprints
            )
            <= max_distance
        )
        build_indices, probe_indices = np.divmod(
            np.flatnonzero(is_match), len(probe_fingerprints)
        )
        pairs = np.column_stack(
            [build_nodes[start + build_indices], probe_nodes[probe_indices]]
        )
        if len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
            yield pairs


def _reduce_to_spanning_forests(
    edge_batches: Iterator[np.ndarray],
) -> Iterator[Columns]:
    """Buffer edges in bounded batches and reduce each batch to a spanning forest, preserving connectivity."""
    buffer, edge_count = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        edge_count += len(edges)
        if edge_count > _EDGE_BATCH_SIZE:
            yield spanning_stars(np.concatenate(buffer))
            buffer, edge_count = [], 0
    if buffer:
        yield spanning_stars(np.concatenate(buffer))


def spanning_stars(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each non-root node with the minimum node of its component, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]
