"""Check SimHash fingerprints, Hamming edges and connected components against a brute-force Python reference."""

import random
from itertools import combinations, pairwise

import pytest
import xxhash

from gridloom.llm import queries
from gridloom.llm.components import EDGE_SCHEMA, connected_components
from gridloom.llm.hamming import find_hamming_edges
from gridloom.llm.simhash import drop_near_duplicates
from tests.llm.support import generate_text, words
from tests.support.compare import assert_same_rows, table_rows


def reference_fingerprint(text):
    tokens = [word.encode().lower() for word in words(text)]
    shingles = [
        tokens[start : start + 4] for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def pairs_within_hamming_distance(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_simhash_groups_match_reference_on_edge_case_corpus(spark, odd_corpus):
    docs = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in table_rows(odd_corpus, "documents")
    ]
    fingerprints = {fingerprint for _, fingerprint in docs}
    roots = reference_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, 4)
    )

    def min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, fp in docs
                if doc_id is not None and roots[fp] == roots[fingerprint]
            ),
            default=None,
        )

    expected = [
        {"doc_id": doc_id, "fingerprint": f"{fp:016x}", "component_id": min_doc_id(fp)}
        for doc_id, fp in docs
    ]
    assert_same_rows(queries.simhash_groups(spark, odd_corpus), expected)


@pytest.mark.parametrize(
    ("radius", "variants_per_fold"),
    [(0, 99), (1, 99), (3, 10**7), (4, 10**7), (4, 9000), (4, 1)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, radius, variants_per_fold
):
    rng, fingerprints = random.Random(radius), {0, -1, -(2**63)}
    for cluster_size, n_variable_bits in [(150, 11), (100, 18), *[(5, 64)] * 60]:
        centre, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), n_variable_bits
        )
        masks = (
            sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(7)))
            for _ in range(cluster_size)
        )
        fingerprints |= {(centre ^ mask) - 2**63 for mask in masks}
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = find_hamming_edges(df, radius, variants_per_fold).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, radius)
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(500), 500)),
        *((2000, n) for n in range(1000, 1500)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(3000, 4000), rng.randrange(3000, 4000)) for _ in range(500)
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame(edges * 2, EDGE_SCHEMA)
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    base = generate_text(0, 3000)
    rows = [
        (5, base),
        (3, base + " tail"),
        (None, base.upper()),
        *[(8, generate_text(1, 40))] * 50,
        (8, generate_text(2, 40)),
    ]
    rows += [
        (None, generate_text(3, 40)),
        (None, generate_text(3, 40)),
        (10, None),
        (9, " "),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "map('k', 1) AS digest"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (3, base + " tail"),
        (8, generate_text(1, 40)),
        (8, generate_text(2, 40)),
        (None, generate_text(3, 40)),
        (9, " "),
    ]
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated.collect()), key=str
    ) == sorted(expected, key=str)
