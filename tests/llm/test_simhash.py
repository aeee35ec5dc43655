import random
import re

import numpy as np
import pytest
import xxhash

from revloom.llm import covering, queries
from revloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    cluster_fingerprints,
    simhash,
    spanning_stars,
)
from revloom.sources.literals import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    groups = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in groups else [root_id]
        while stack:
            bits = fingerprints[stack.pop()]
            neighbors = [
                doc_id
                for doc_id, other_bits in fingerprints.items()
                if doc_id not in groups
                and (bits ^ other_bits).bit_count() <= max_distance
            ]
            groups |= dict.fromkeys(neighbors, root_id)
            stack += neighbors
    return groups


def flip_random_bits(bits: int, count: int, rng: random.Random) -> int:
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a b c d", prose(3_000, 1, vocabulary=5)],
    ids=lambda text: repr(text)[:12],
)
def test_simhash_matches_reference(text):
    assert simhash((text or "").encode()) == reference_simhash(text)


def test_block_is_replicated_to_exactly_the_codewords_within_radius_plus_threshold():
    codewords = np.zeros(1, np.uint64)
    for shift in range(12):
        codewords = np.concatenate(
            [codewords, codewords ^ np.uint64(covering.GENERATOR_POLYNOMIAL << shift)]
        )
    blocks = np.random.default_rng(1).integers(0, 1 << 23, 200).astype(np.uint64)
    replicas = next(covering.replicate_to_anchors(blocks, 3, np.zeros(0, np.int32)))
    for index, block in enumerate(blocks):
        distances = np.bitwise_count(codewords ^ block)
        block_replicas = replicas.only(replicas.source == index)
        assert sorted(block_replicas.anchor - 4096) == sorted(
            codewords[distances <= 6] >> 11
        )
        assert list(block_replicas.anchor[block_replicas.resident] - 4096) == list(
            codewords[distances <= 3] >> 11
        )


@pytest.mark.parametrize("divided_share", [0, 0.5, 1])
def test_near_duplicate_pairs_are_colocated_at_a_home_anchor(divided_share):
    rng = random.Random(2)
    left = [rng.getrandbits(64) for _ in range(1_500)]
    left, right = (
        np.array(side, np.uint64)
        for side in (left, [flip_random_bits(bits, 3, rng) for bits in left])
    )
    home_anchors = np.unique(
        np.concatenate(list(covering.splittable_home_anchors(left)))
    )
    skewed_anchors = home_anchors[
        np.random.default_rng(1).random(len(home_anchors)) < divided_share
    ]

    def encode_keys(replicas: covering.Copies) -> np.ndarray:
        return replicas.anchor * len(left) + replicas.source

    home_keys = np.concatenate(
        [
            encode_keys(batch.only(batch.resident))
            for batch in covering.replicate_to_anchors(left, 3, skewed_anchors)
        ]
    )
    probe_keys = np.concatenate(
        [
            encode_keys(batch)
            for batch in covering.replicate_to_anchors(right, 3, skewed_anchors)
        ]
    )
    assert len(home_keys) == len(left) and np.isin(home_keys, probe_keys).all()


@pytest.mark.parametrize("max_residents", [1, 1_024])
def test_clusters_match_all_pairs_comparison(spark, max_residents):
    rng, values = random.Random(5), []
    for _ in range(25):
        values.append(rng.getrandbits(64))
        for _ in range(12):
            values.append(flip_random_bits(values[-1], rng.randrange(6), rng))
    values += [flip_random_bits(values[0], rng.randrange(4), rng) for _ in range(200)]
    fingerprints = dict(zip(rng.sample(range(-500, 500), len(values)), values))
    signed_rows = [
        (doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in fingerprints.items()
    ]

    fingerprints_df = create_local_df(
        spark, signed_rows, "doc_id long, fingerprint long"
    )
    clusters = dict(cluster_fingerprints(fingerprints_df, 3, max_residents).collect())
    assert {doc_id: clusters[bits] for doc_id, bits in signed_rows} == reference_groups(
        fingerprints
    )


def test_spanning_stars_are_rooted_at_smallest_node():
    nodes, roots = spanning_stars(
        np.array([[9, 7], [3, 8], [7, 8], [20, 21], [21, 20]])
    )
    assert dict(zip(nodes.tolist(), roots.tolist())) == {7: 3, 8: 3, 9: 3, 21: 20}


def test_deduplication_handles_edge_case_rows(spark):
    long_text = prose(40_000, 1)
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "x"),
            (3, "x"),
            (21, long_text),
            (20, f"{long_text.upper()} more"),
        ],
    )
    expected = {doc_id: doc_id for doc_id in range(len(EDGE_CASE_TEXTS))} | {
        1: 0,
        2: 0,
        20: 20,
        21: 20,
    }
    actual = find_near_duplicates(docs_df).select("doc_id", "component_id").collect()
    assert sorted(actual) == sorted([*expected.items(), (3, 3)])

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        set(expected.values())
    )


def test_near_duplicate_groups_on_sample_documents(spark, samples):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_rows(samples["sf0.001"], "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in reference_groups(fingerprints).items()
    ]
    assert sorted(
        queries.near_copy_groups(spark, samples["sf0.001"]).collect()
    ) == sorted(expected)
