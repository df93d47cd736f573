import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from starcast.llm.components import connected_components
from starcast.llm.covering import anchors_within
from starcast.llm.queries import simhash_duplicates
from starcast.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    cluster_by_simhash,
)
from starcast.session import create_local_dataframe, session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df_from_rows,
    create_documents_df,
    generate_text,
    read_sample_texts,
    words,
    write_documents,
)
from tests.llm.graphs import find_connected_components
from tests.support import collect_sorted_rows


def compute_reference_simhash(text: str | None) -> int:
    tokens = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(tokens[n : n + 3])
        for n in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprint_probes_primary_anchor_of_every_neighbour(distance):
    rng = np.random.default_rng(distance)
    fingerprints = rng.integers(-(2**63), 2**63, 3000)
    neighbours = fingerprints.copy()
    for _ in range(distance):
        neighbours ^= np.left_shift(1, rng.integers(0, 64, len(fingerprints)))
    neighbour_indices, primary_anchors = anchors_within(neighbours, 0)
    assert neighbour_indices.tolist() == list(range(len(fingerprints)))
    probe_indices, probe_anchors = anchors_within(fingerprints, distance)
    assert probe_indices[
        probe_anchors == primary_anchors[probe_indices]
    ].tolist() == list(range(len(fingerprints)))


def test_clusters_match_brute_force(spark, tmp_path, either_plan):
    rng = random.Random(3)
    current_words = words(400, "chain")
    edited_texts = []
    for step in range(250):
        current_words[rng.randrange(400)] = f"edit{step}"
        edited_texts.append(" ".join(current_words))
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_texts,
        *read_sample_texts(),
        generate_text(30_000, 1),
        *["A copy of it"] * 250,
    ]
    rng.shuffle(texts)

    fingerprints = np.array(
        [compute_reference_simhash(text) for text in texts], np.uint64
    )
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    assert {1, 2, 3} <= set(distances.flat)
    component_ids = find_connected_components(distances <= 2)
    expected = [
        (n, f"{fingerprint:016x}", component_ids[n])
        for n, fingerprint in enumerate(fingerprints)
    ]
    assert (
        collect_sorted_rows(simhash_duplicates(spark, write_documents(tmp_path, texts)))
        == expected
    )


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_splitting_hot_anchors_preserves_clusters(spark, scale_out, distance):
    rng = np.random.default_rng(distance)
    fingerprints = np.repeat(rng.integers(-(2**63), 2**63, 4), 100)
    for _ in range(distance + 2):
        fingerprints ^= np.left_shift(
            rng.random(400) < 0.8, rng.choice(np.arange(0, 64, 3), 400)
        )
    bucket_sizes = np.unique(
        anchors_within(np.unique(fingerprints), 0)[1], return_counts=True
    )[1]
    assert bucket_sizes.min() <= 3 < bucket_sizes.max()

    unsigned = fingerprints.view(np.uint64)
    component_ids = find_connected_components(
        np.bitwise_count(unsigned[:, None] ^ unsigned) <= distance
    )
    fingerprints_df = create_local_dataframe(
        spark, enumerate(fingerprints.tolist()), "doc_id bigint, fingerprint bigint"
    )
    clusters_df = cluster_fingerprints(
        fingerprints_df.coalesce(2), distance, crowd_size=3
    )
    assert dict(clusters_df.collect()) == dict(
        zip(fingerprints.tolist(), component_ids)
    )


def test_connected_components_handles_long_paths_across_partitions(spark):
    path = random.Random(4).sample(range(-50, 70), 120)
    star_edges = [(9000, leaf) for leaf in range(1000, 1300)]
    edges_df = create_local_dataframe(
        spark, [*zip(path, path[1:]), *star_edges, (500, 500)], "a bigint, b bigint"
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(
        spark, no_coalesce_conf | {"spark.sql.shuffle.partitions": "4"}
    ):
        actual = dict(connected_components(edges_df.repartition(4)).collect())
    expected = dict.fromkeys(range(-49, 70), -50) | dict.fromkeys(
        [*range(1001, 1300), 9000], 1000
    )
    assert actual == expected


def test_drop_near_duplicates_keeps_one_document_per_cluster(spark):
    rows = [
        (5, "Same text here"),
        (3, "same  TEXT here"),
        (3, "same  TEXT here"),
        (9, "other"),
    ]
    rows += [(None, "same text here"), (7, None), (8, "")]
    corpus_df = create_documents_df_from_rows(spark, rows).withColumn(
        "fingerprint", lit("mine")
    )
    deduplicated_rows = collect_sorted_rows(
        drop_near_duplicates(corpus_df).select("doc_id", "fingerprint")
    )
    assert deduplicated_rows == [(doc_id, "mine") for doc_id in (None, 3, 3, 7, 9)]
    assert cluster_by_simhash(create_documents_df(spark, [])).collect() == []
