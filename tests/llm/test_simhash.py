"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from tests.comparison import assert_rows
from tests.llm.corpus import ascii_lower, read_rows
from tests.rows import create_df
from txnrisk.llm.queries import near_duplicate_groups
from txnrisk.llm.simhash import drop_near_duplicates, build_similarity_edges


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(1, len(words) - 2)) if words
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(fingerprints, max_distance=3):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


def test_groups_match_brute_force(spark, corpus_dir):
    docs = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in read_rows(corpus_dir)
    ]
    groups = brute_force_groups({fingerprint for _, fingerprint in docs})
    expected = []
    for doc_id, fingerprint in docs:
        member_ids = [
            other_id
            for other_id, other_fingerprint in docs
            if groups[other_fingerprint] == groups[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                f"{fingerprint:016x}",
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    assert_rows(near_duplicate_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(3, 4096), (3, 40), (1, 4096), (6, 300)]
)
def test_edges_preserve_connectivity_in_dense_cluster_and_at_max_distance(
    spark, max_distance, block_size
):
    rng = random.Random(0)

    def flip_random_bits(fingerprint, n_bits, positions=range(64)):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    dense_cluster = {
        flip_random_bits(2**63, rng.randint(0, 7), range(0, 64, 3)) for _ in range(1200)
    }
    centres = [rng.getrandbits(64) for _ in range(300)]
    boundary_cases = {
        flip_random_bits(centre, max_distance + i % 2)
        for i, centre in enumerate(centres)
    }
    fingerprints = {
        (value + 2**63) % 2**64 - 2**63
        for value in {*dense_cluster, *centres, *boundary_cases}
    }

    fingerprints_df = create_df(
        spark, [{"fingerprint": value} for value in fingerprints], "fingerprint bigint"
    )
    edges = build_similarity_edges(fingerprints_df, max_distance, block_size).collect()
    assert reference_components(fingerprints, edges) == brute_force_groups(
        fingerprints, max_distance
    )


def test_dense_shard_produces_linear_edge_count(spark):
    edges = build_similarity_edges(
        spark.range(4096).selectExpr("id AS fingerprint")
    ).collect()
    assert (
        set(reference_components(range(4096), edges).values()) == {0}
        and len(edges) <= 8 * 4096
    )


def test_deduplication_keeps_one_unchanged_row_per_group(odd_corpus):
    docs = read_rows(odd_corpus.root)
    fingerprints = [reference_fingerprint(row["text"]) for row in docs]
    groups = brute_force_groups(set(fingerprints))
    first_row_by_group = {}
    for row, fingerprint in sorted(
        zip(docs, fingerprints), key=lambda d: (d[0]["doc_id"] is None, d[0]["doc_id"])
    ):
        first_row_by_group.setdefault(groups[fingerprint], row.values())
    assert len(first_row_by_group) <= len(docs) - 10
    assert_rows(drop_near_duplicates(odd_corpus.documents), first_row_by_group.values())
