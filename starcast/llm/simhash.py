"""Detect near-duplicate documents using SimHash and an exact Hamming distance search.

Fingerprints are deduplicated first. Each is then replicated to the nearby anchors of a covering
code and compared with the fingerprints that have that anchor as their home bucket
(Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014).

Near duplicates of one text skew the data towards a few hot buckets. These are split by joining on
the midpoints between close fingerprints, which gives the same clusters with a fixed amount of work
per fingerprint.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, explode, expr, when
from xxhash import xxh64_intdigest

from starcast.llm.columns import utf8
from starcast.llm.components import connected_components
from starcast.llm.covering import anchors_within
from starcast.llm.tables import working_tables
from starcast.llm.tasks import make_batch_udf, map_batches
from starcast.operators.joins import lookup_join
from starcast.storage.scratch import WorkingTables

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# An anchor is hot if it is the home bucket of more than this many fingerprints.
HOT_BUCKET_SIZE = 256

_FINGERPRINT_BATCH_SIZE = 1024


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
    is treated as one shingle, and a text with no words has fingerprint 0.
    """

    def hash_text(content: bytes) -> int:
        words = content.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(counts > len(hashes) // 2).view(np.int64).item()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(hash_text, texts.to_pylist()), pa.int64())

    return make_batch_udf(hash_batch, "bigint")(utf8(text))


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's smallest id).

    Clusters are connected components of fingerprints within Hamming distance `max_distance`. This
    includes 0, the fingerprint of empty texts. Rows with a null id get a null `component_id`.
    """
    hashed = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    with working_tables(documents.sparkSession) as tables:
        hashed = tables.keep(tables.write(hashed, "fingerprints"))
    clusters = cluster_fingerprints(hashed, max_distance)
    component = when(col("doc_id").isNotNull(), col("component_id")).alias(
        "component_id"
    )
    return lookup_join(hashed, clusters, "fingerprint").select(
        "doc_id", "fingerprint", component
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    crowd_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Map each distinct `fingerprint` to `component_id`, the smallest `doc_id` in its cluster.

    Rows with a null `doc_id` or `fingerprint` are ignored. `crowd_size` is the hot bucket
    threshold; it affects performance but never the result.
    """
    non_null = fingerprints.select("doc_id", "fingerprint").dropna()
    deduplicated = non_null.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    with working_tables(fingerprints.sparkSession) as tables:
        bucketed = tables.write(_explode_anchors(deduplicated, 0), "residents")
        components = connected_components(
            _find_links(bucketed, max_distance, crowd_size, tables)
        )
        clusters = bucketed.join(components, "node", "left").select(
            "fingerprint", coalesce("component_id", "node").alias("component_id")
        )
        return tables.keep(tables.write(clusters, "classes"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the document with the smallest id in each `cluster_by_simhash` cluster."""
    clusters = cluster_by_simhash(documents, shingle_words, max_distance)
    duplicates = clusters.filter(col("doc_id") != col("component_id")).select("doc_id")
    return documents.join(duplicates.hint("shuffle_hash"), "doc_id", "left_anti")


def _find_links(
    bucketed: DataFrame, max_distance: int, crowd_size: int, tables: WorkingTables
) -> DataFrame:
    """Return enough edges between close fingerprints to connect all pairs within `max_distance`."""
    sizes = bucketed.groupBy("anchor").count()
    hot_anchors = tables.write(
        sizes.filter(col("count") > crowd_size).select("anchor"), "crowded"
    )
    probes = _explode_anchors(bucketed, max_distance).toDF(
        "anchor", "visitor", "visitor_node"
    )

    cold_members = lookup_join(bucketed, hot_anchors, "anchor", "left_anti")
    candidates = lookup_join(
        probes, cold_members, "anchor", "inner", keys_from=bucketed
    )
    distance = bit_count(col("visitor").bitwiseXOR(col("fingerprint")))
    edges = candidates.filter(distance.between(1, max_distance)).select(
        "visitor_node", "node"
    )

    hot_probes = lookup_join(
        probes, hot_anchors, "anchor", "left_semi", keys_from=bucketed
    )
    hot_members = lookup_join(bucketed, hot_anchors, "anchor", "left_semi")
    return edges.union(
        _meet_in_the_middle_links(
            hot_probes.drop("anchor").distinct(), hot_members, max_distance
        )
    )


def _meet_in_the_middle_links(
    probes: DataFrame, members: DataFrame, max_distance: int
) -> DataFrame:
    """Find edges by joining on the points within half of `max_distance` of both fingerprints.

    Bucket members around one point are all close to each other, so the smallest node represents
    them. There are no hot keys: at the default distance, at most 65 distinct fingerprints share a
    point.
    """
    member_radius = max_distance // 2
    probe_radius = max_distance - max_distance // 2
    by_point = _explode_hamming_ball(members, "fingerprint", member_radius).groupBy(
        "point"
    )
    min_nodes = by_point.agg(F.min("node").alias("node"))
    pairs = _explode_hamming_ball(probes, "visitor", probe_radius).join(
        min_nodes.hint("merge"), "point"
    )
    return pairs.filter(col("visitor_node") != col("node")).select(
        "visitor_node", "node"
    )


def _explode_hamming_ball(df: DataFrame, column: str, distance: int) -> DataFrame:
    """Explode each row into every `point` that differs from `column` in at most `distance` bits."""
    bit_masks = expr(
        "array_append(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), 0L)"
    )
    points = df.withColumnRenamed(column, "point")
    for _ in range(distance):
        exploded = points.withColumn("step", explode(bit_masks))
        points = exploded.withColumn(
            "point", col("point").bitwiseXOR(col("step"))
        ).drop("step")
    return points


def _explode_anchors(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Replicate each row to its home anchor and to the higher-valued anchors within range.

    A pair is therefore compared at the greater of its two home anchors.
    """

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for start in range(0, batch.num_rows, _FINGERPRINT_BATCH_SIZE):
                chunk = batch.slice(start, _FINGERPRINT_BATCH_SIZE)
                values, nodes = (column.to_numpy() for column in chunk.columns)
                _, home_anchors = anchors_within(values, 0)
                row_indices, anchors = anchors_within(values, distance)
                mask = anchors >= home_anchors[row_indices]
                yield [
                    anchors[mask],
                    values[row_indices[mask]],
                    nodes[row_indices[mask]],
                ]

    projected = fingerprints.select("fingerprint", col("node").cast("bigint"))
    return map_batches(
        projected, replicate, "anchor bigint, fingerprint bigint, node bigint"
    )
