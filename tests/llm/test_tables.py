"""Tests that operator stages process text in size-limited Arrow batches."""

from starcast.llm.tables import working_tables
from starcast.llm.tasks import map_batches


def test_working_tables_limits_arrow_batch_size_for_long_texts(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    texts_df = spark.range(0, 2000, 1, 1).selectExpr(
        "repeat('word ', 2000) || id AS text"
    )

    def get_batch_sizes(batches):
        return ([[len(batch)], [batch.nbytes]] for batch in batches)

    with working_tables(spark) as tables:
        sizes_df = map_batches(
            texts_df, get_batch_sizes, "n_rows bigint, n_bytes bigint"
        )
        row_counts, byte_sizes = zip(*tables.write(sizes_df, "sizes").collect())
    assert sum(row_counts) == 2000
    assert max(byte_sizes) < 3 * 2**20
    assert spark.conf.get(conf_key) == original_value
