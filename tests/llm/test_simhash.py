"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from functools import partial
from itertools import combinations

import pytest
import xxhash

from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_planned_broadcasts,
    generate_text,
    read_stored_texts,
    with_edge_case_ids,
    words_in,
)
from weirline.llm.simhash import (
    find_near_duplicate_edges,
    near_duplicates,
    simhash_groups,
)
from weirline.operators.components import connected_components


def fingerprint(text: str | None) -> int:
    words = words_in(
        (text or "").translate({code: code + 32 for code in range(65, 91)})
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in bits)


def to_signed_int64(number: int) -> int:
    return number - (number >> 63 << 64)


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def hamming_components(fingerprints, max_distance: int) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints,
        (pair for pair in pairs if (pair[0] ^ pair[1]).bit_count() <= max_distance),
    )


def reference_near_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = hamming_components([fp for _, fp in fingerprints], 2)

    def get_min_doc_id(fp: int) -> int | None:
        ids = (
            doc_id
            for doc_id, other_fp in fingerprints
            if other_fp in components[fp] and doc_id is not None
        )
        return min(ids, default=None)

    return [(doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in fingerprints]


@pytest.mark.parametrize(
    ("distance", "crowd"), [(1, 999), (2, 999), (2, 3), (3, 12), (4, 999)]
)
def test_edges_match_reference_hamming_components(spark, distance, crowd):
    rng, fingerprints = random.Random(distance), set()
    for base_fp in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]:
        for _ in range(40):
            fingerprints.add(
                base_fp
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    df = spark.createDataFrame(
        [(to_signed_int64(fp),) for fp in fingerprints], "fingerprint bigint"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_near_duplicate_edges(df, distance, crowd).collect()
    ]
    assert edges and all(0 < (src ^ dst).bit_count() <= distance for src, dst in edges)
    assert reference_components(fingerprints, edges) == hamming_components(
        fingerprints, distance
    )


def test_finds_every_two_bit_difference_exactly_once(spark):
    rng = random.Random(0)
    cases = ((rng.getrandbits(64), bits) for bits in combinations(range(64), 2))
    pairs = [
        sorted([to_signed_int64(fp), to_signed_int64(fp ^ 1 << a ^ 1 << b)])
        for fp, (a, b) in cases
    ]
    df = spark.createDataFrame(
        [(fp,) for pair in pairs for fp in pair], "fingerprint bigint"
    )
    assert sorted(map(sorted, find_near_duplicate_edges(df).collect())) == sorted(pairs)


def test_handles_edge_cases_near_duplicates_and_hot_keys(spark):
    similar_texts = [
        f"{generate_text(1, 600)} {generate_text(seed, seed % 9)}" for seed in range(30)
    ]
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(2, 40_000),
            *similar_texts,
            *[generate_text(3, 20)] * 60,
        ]
    )
    expected = reference_near_dedup(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    actual_df = near_duplicates(documents(spark, rows))
    assert_rows(
        actual_df,
        [
            (doc_id, to_signed_int64(fp), min_doc_id)
            for doc_id, fp, min_doc_id in expected
        ],
    )


def test_query_broadcasts_only_hot_keys(spark, tmp_path):
    docs = documents(spark, [(i, generate_text(i, 30)) for i in range(200)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    broadcasts = get_planned_broadcasts(lambda: simhash_groups(spark, str(tmp_path)))
    assert broadcasts and [node for node in broadcasts if "_parts" not in node] == []


def test_edges_exceeding_task_limit_are_not_broadcast(spark, tmp_path, monkeypatch):
    components_with_low_limit = partial(connected_components, task_edges=40)
    monkeypatch.setattr(
        "weirline.llm.simhash.connected_components", components_with_low_limit
    )
    rows = [(i, f"{generate_text(i // 8, 102)} {i}") for i in range(120)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, f"{fp:016x}", min_doc_id)
        for doc_id, fp, min_doc_id in reference_near_dedup(rows)
    ]
    assert len({row[1] for row in expected}) - len({row[2] for row in expected}) > 40

    def run_and_verify_query():
        actual_df = simhash_groups(spark, str(tmp_path))
        assert_rows(actual_df, expected)
        return actual_df

    broadcasts = get_planned_broadcasts(run_and_verify_query)
    assert broadcasts and [node for node in broadcasts if "_parts" not in node] == []


def test_query_matches_brute_force(spark, small_tables):
    expected = reference_near_dedup(read_stored_texts(small_tables))
    actual_df = simhash_groups(spark, small_tables)
    assert_rows(
        actual_df,
        [(doc_id, f"{fp:016x}", min_doc_id) for doc_id, fp, min_doc_id in expected],
    )
