import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from starcast.llm.importance import (
    ImportanceModel,
    count_ngrams,
    select_target_documents,
    resample,
)
from starcast.llm.queries import read_table
from starcast.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df_from_rows,
    create_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows, get_sample_dir

TOKEN_PATTERN = re.compile(r"[!-/:-@\[-`{-~]+|[^!-/:-@\[-`{-~ \t-\r]+")


def test_count_ngrams_counts_all_unigrams_and_bigrams(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(60, 1), "go go go, stop stop"]
    expected = Counter()
    for text in texts:
        tokens = TOKEN_PATTERN.findall(text or "")
        masked_tokens = [
            "" if token == previous else token
            for previous, token in zip([None, *tokens], tokens)
        ]
        expected.update([*masked_tokens, *zip([None, *masked_tokens], masked_tokens)])
    counts = count_ngrams(create_documents_df(spark, texts), buckets=2**22)
    assert sorted(counts[counts > 0]) == sorted(expected.values())


def test_resampling_agrees_with_held_out_labels(spark):
    data_dir = get_sample_dir("sf0.01")
    corpus_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = ImportanceModel.fit(
        select_target_documents(corpus_df, labels_df.filter("doc_id % 2 = 0")),
        corpus_df,
    )
    held_out_df = resample(corpus_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99
    assert keep_rates[0] <= 0.1


def test_documents_are_sampled_in_proportion_to_weight(spark):
    # With a single bucket, each n-gram doubles the weight, so a second word quadruples it.
    model = ImportanceModel(np.array([math.log(2)]))
    corpus_df = create_documents_df(spark, ["one", "one two"] * 10_000)
    sampled_df = resample(corpus_df, model, k=500).filter("kept")
    counts = dict(sampled_df.groupBy("text").count().collect())
    assert sum(counts.values()) == 500
    assert counts["one two"] / 500 == pytest.approx(0.8, abs=0.06)
    assert collect_sorted_rows(sampled_df) == collect_sorted_rows(
        resample(corpus_df.repartition(5), model, k=500).filter("kept")
    )


def test_target_set_is_capped_and_contains_only_high_quality_documents(spark):
    labels = [(n, [1, 0, None][n % 3]) for n in range(90)] * 2
    labels = create_local_dataframe(spark, labels, "doc_id bigint, quality int")
    target_rows = select_target_documents(
        create_documents_df(spark, ["text"] * 60), labels, max_documents=8
    ).collect()
    assert [row.doc_id % 3 for row in target_rows] == [0] * 8


def test_resample_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, "same"),
        (3, "same"),
        (None, "no id"),
        (5, generate_text(50_000, 5)),
    ]
    corpus_df = create_documents_df_from_rows(spark, rows).withColumns(
        {"kept": lit("old"), "key": lit(1)}
    )
    uniform_model = ImportanceModel.fit(create_documents_df(spark, []), corpus_df)
    result_rows = resample(corpus_df, uniform_model).collect()
    assert [row.kept for row in result_rows] == [False, False, True, True, True, True]
    assert [row.log_weight for row in result_rows] == [None, None, 0, 0, 0, 0]
    assert not any(
        row.kept for row in resample(corpus_df, uniform_model, k=0).collect()
    )
    assert resample(create_documents_df(spark, []), uniform_model).collect() == []
