"""Select documents that resemble a target corpus using importance resampling.

Target and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's weight
is its likelihood ratio between the target and raw models. Adding Gumbel noise to the log weights
and taking the top k samples k documents without replacement, in proportion to their weights
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from starcast.llm.arrays import (
    GOLDEN_GAMMA,
    WHITE_SPACE,
    Tokens,
    mix64,
    counts_to_offsets,
)
from starcast.llm.columns import utf8
from starcast.llm.tables import working_tables
from starcast.llm.tasks import make_batch_udf, map_batches, split_batches_by_text_size
from starcast.operators.ordering import with_group_rank

BUCKETS = 10_000
MAX_TARGET_DOCUMENTS = 50_000

# The default sample size is the number of documents with at least this weight.
MIN_PLAUSIBLE_WEIGHT = 1e-6

# Tokens are runs of word characters (1) or of punctuation (2); all non-ASCII counts as letters.
_BYTE_CLASSES = np.ones(256, np.uint8)
_BYTE_CLASSES[list(string.punctuation.encode())] = 2
_BYTE_CLASSES[list(WHITE_SPACE)] = 0

# A target count is significant beyond this many standard deviations from the raw model's estimate.
_SIGNIFICANT_DEVIATIONS = 4

# Overdispersion: words cluster by language and topic, so even large counts vary by this fraction.
_BURSTINESS = 0.125

# Log ratios are summed as integer multiples of this, so a weight never depends on its batch.
_LOG_UNIT = 2.0**-24


def _hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unigram and bigram hash buckets, and each text's token offsets.

    A token equal to its predecessor is replaced with a sentinel. Otherwise a bag of n-grams could
    not learn repetition as a feature, since each repeated word produces a different n-gram.
    """
    tokens = Tokens.of(texts, _BYTE_CLASSES)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.append(np.uint64(0), values)
        shifted[tokens.offsets] = 0
        return shifted[:-1]

    unigrams = np.where(
        tokens.hashes == lag(tokens.hashes), GOLDEN_GAMMA, tokens.hashes
    )
    hashes = np.stack([unigrams, mix64(lag(unigrams) * GOLDEN_GAMMA + unigrams)])
    return (((hashes >> 32) * np.uint64(buckets)) >> 32).view(np.int64), tokens.offsets


def count_ngrams(documents: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, pre-aggregating within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(buckets, np.int64)
        for batch in split_batches_by_text_size(batches):
            ngrams, _ = _hashed_ngrams(batch["text"], buckets)
            counts += np.bincount(ngrams.ravel(), minlength=buckets)
        yield [nonzero := np.flatnonzero(counts), counts[nonzero]]

    texts = documents.select(utf8("text").alias("text"))
    partial_counts = map_batches(texts, count_partition, "bucket bigint, n bigint")
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """Per-bucket log probability ratios of the target corpus to the raw corpus."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, target_df: DataFrame, raw_df: DataFrame, buckets: int = BUCKETS
    ) -> "ImportanceModel":
        """Fit the model on the n-gram counts of all texts in both DataFrames.

        The target model backs off to the raw model in buckets with no significant difference. This
        avoids overfitting a small target corpus, and an empty one gives uniform weights.
        """
        target_counts = count_ngrams(target_df, buckets)
        raw_counts = count_ngrams(raw_df, buckets) + 1
        expected = raw_counts * np.median(target_counts / raw_counts)
        if not expected.any():
            expected = raw_counts * (target_counts.sum() + 1) / raw_counts.sum()
        stddev = np.sqrt(1 + expected + np.square(_BURSTINESS * expected))
        is_significant = (
            np.abs(target_counts - expected) > _SIGNIFICANT_DEVIATIONS * stddev
        )
        smoothed = np.where(is_significant, target_counts + 1, expected)
        return cls(
            np.log(smoothed / smoothed.sum()) - np.log(raw_counts / raw_counts.sum())
        )

    def log_weight(self, text: Column | str) -> Column:
        """Return the log importance weight of a text, or null if it has no tokens."""
        quantized_ratios = np.round(self.log_ratios / _LOG_UNIT).astype(np.int64)

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            ngrams, offsets = _hashed_ngrams(texts, len(quantized_ratios))
            sums = np.diff(
                counts_to_offsets(quantized_ratios[ngrams].sum(axis=0))[offsets]
            )
            return pa.array(sums * _LOG_UNIT, mask=np.diff(offsets) == 0)

        return make_batch_udf(compute_log_weights, "double")(utf8(text))


def select_target_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TARGET_DOCUMENTS
) -> DataFrame:
    """Return a deterministic sample of up to `max_documents` documents labelled with `quality` 1.

    The limit keeps the ids small enough to broadcast, which avoids shuffling the text.
    """
    positive_ids = labels.filter(col("quality") == 1).select("doc_id").distinct()
    matched_ids = positive_ids.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_ids = matched_ids.orderBy(xxhash64("doc_id")).limit(max_documents)
    return documents.join(broadcast(sampled_ids), "doc_id", "left_semi")


def resample(
    documents: DataFrame, model: ImportanceModel, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Add a `log_weight` column and a `kept` flag marking the `k` sampled documents.

    `k` defaults to the number of documents with a weight of at least `MIN_PLAUSIBLE_WEIGHT`, which
    makes this a quality filter. Texts without tokens have a null weight and are never sampled. The
    noise is a hash of seed, id and text, so reruns select the same documents and duplicate rows are
    sampled together.
    """
    weighted_df = documents.withColumn("log_weight", model.log_weight("text"))
    random_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    gumbel_key = col("log_weight") - log(-log((random_bits + 0.5) / 2.0**52))

    # Recomputing the weights is cheaper than shuffling the text to join it with its key.
    with working_tables(documents.sparkSession) as tables:
        keys = tables.write(
            weighted_df.select("log_weight", gumbel_key.alias("key")), "keys"
        ).dropna()
        if k is None:
            k = keys.filter(col("log_weight") >= math.log(MIN_PLAUSIBLE_WEIGHT)).count()
        single_group_df = keys.selectExpr("0 AS corpus", "key")
        ranked_df = with_group_rank(single_group_df, "corpus", [desc("key")], "place")
        threshold = ranked_df.filter(col("place") <= k).agg(F.min("key")).first()[0]
    return weighted_df.withColumn("kept", coalesce(gumbel_key >= threshold, lit(False)))
