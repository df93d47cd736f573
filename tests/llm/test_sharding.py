import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starcast.llm.queries import document_shards
from starcast.llm.sharding import assign_shards, shard_documents
from starcast.session import create_local_dataframe, session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df_from_rows,
    create_documents_df,
    read_sample_texts,
    write_documents,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def compute_min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the minimum size of the largest shard, by dynamic programming over all split points."""
    prefix_sums = np.array([0, *accumulate(sizes)])
    min_capacities = prefix_sums
    for _ in range(num_shards - 1):
        min_capacities = [
            np.maximum(min_capacities, total - prefix_sums)[: i + 1].min()
            for i, total in enumerate(prefix_sums)
        ]
    return min_capacities[-1]


def assert_contiguous_slots(rows: list) -> None:
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize(
    ("groups", "shards", "hot_rows"),
    [(600, 7, 0), (300, 5, 150), (3, 6, 0), (20, 1, 0)],
)
def test_assign_shards_minimizes_max_shard_size(spark, groups, shards, hot_rows):
    rng = random.Random(groups)
    group_ids = [*range(groups), *[groups // 2] * hot_rows]
    rows = [
        (n, group, int(rng.lognormvariate(6, 1.5)) + 1)
        for n, group in enumerate(group_ids)
    ]
    input_df = create_local_dataframe(spark, rows, "n int, group int, size int")
    with session_settings(spark, NO_COALESCE_CONF):
        columns = col("size"), col("group"), col("n")
        sharded_rows = assign_shards(input_df, shards, *columns, probes=128).collect()

    group_sizes, shard_sizes = Counter(), Counter()
    for row in sharded_rows:
        group_sizes[row.group] += row.size
        shard_sizes[row.shard] += row.size
    ordered_group_sizes = [group_sizes[group] for group in range(groups)]
    assert max(shard_sizes.values()) == compute_min_shard_capacity(
        ordered_group_sizes, shards
    )
    assert sorted(shard_sizes) == list(range(min(shards, groups)))
    assert len({(row.group, row.shard) for row in sharded_rows}) == groups
    sorted_rows = sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    assert [(row.group, row.n) for row in sorted_rows] == sorted(
        (group, n) for n, group, _ in rows
    )
    assert_contiguous_slots(sharded_rows)


def test_query_balances_bytes_and_colocates_identical_texts(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *read_sample_texts("sf0.01")]
    rows = sorted(document_shards(spark, write_documents(tmp_path, texts)).collect())
    contents = [(text or "").encode() for text in texts]
    assert [row[:4] for row in rows] == [
        (doc_id, len(content) + 16, zlib.crc32(content), "bytes")
        for doc_id, content in enumerate(contents)
    ]
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(set(texts))
    assert_contiguous_slots(rows)

    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    max_group_size = max(
        n * (len(content) + 16) for content, n in Counter(contents).items()
    )
    assert len(shard_sizes) == 40
    assert np.abs(shard_sizes - shard_sizes.mean()).max() <= max_group_size


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [(1, "a"), (1, "a"), (None, None), (2, "b")]
    extra_columns = {
        name: lit("mine") for name in ("row", "end", "position", "shard", "a.b")
    }
    sharded_df = shard_documents(
        create_documents_df_from_rows(spark, rows).withColumns(extra_columns), 2
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "row",
        "end",
        "position",
        "a.b",
        "shard",
        "slot",
    ]
    assert Counter(row[:3] for row in sharded_df.collect()) == Counter(
        (*row, "mine") for row in rows
    )
    assert shard_documents(create_documents_df(spark, []), 40).collect() == []
