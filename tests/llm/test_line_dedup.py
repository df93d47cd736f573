from pyspark.sql.functions import lit

from starcast.llm import queries_sql
from starcast.llm.line_dedup import remove_repeated_lines
from starcast.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df_from_rows,
    create_documents_df,
    run_sql,
    read_sample_texts,
    write_documents,
)
from tests.support import assert_same_rows, collect_sorted_rows

FOOTER = "All rights reserved"


def test_query_matches_reference_sql(spark, tmp_path, either_plan):
    many_lines = "\n".join(f"line number {n % 9000}" for n in range(20_000))
    variants = ["ÄPFEL und Birnen", "äpfel und birnen", "\x0b Äpfel UND Birnen\r"]
    variants += ["123456789", "ééééééééé"]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *variants * 2,
        many_lines,
        many_lines[100_000:],
        *read_sample_texts(),
    ]
    texts += [f"page {n}\n{FOOTER}" for n in range(150)]
    data_dir = write_documents(tmp_path, texts)
    expected = run_sql(data_dir, "documents", queries_sql.DEDUPLICATED_LINES_SQL)
    assert_same_rows(deduplicated_lines(spark, data_dir).toArrow(), expected)


def test_threshold_uses_document_frequency_and_first_occurrence_can_be_dropped(spark):
    texts = [
        f"{FOOTER}\nonly in two\n{FOOTER}",
        f"only in two\n{FOOTER}\nend",
        FOOTER.upper(),
    ]
    cleaned_df = remove_repeated_lines(
        create_documents_df(spark, texts), min_documents=3, keep_first=False
    )
    assert collect_sorted_rows(
        cleaned_df.select("doc_id", "text", "dropped_lines")
    ) == [
        (0, "only in two", [0, 2]),
        (1, "only in two\nend", [1]),
        (2, "", [0]),
    ]


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (1, FOOTER),
        (1, FOOTER),
        (2, f"a\n{FOOTER}"),
        (2, f"{FOOTER}\nb"),
        (None, FOOTER),
    ]
    extra_columns = {
        name: lit("mine") for name in ("text_hash", "line", "dropped_lines")
    }
    cleaned_df = remove_repeated_lines(
        create_documents_df_from_rows(spark, [*rows, (3, None)]).withColumns(
            extra_columns
        )
    )
    assert collect_sorted_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "text_hash")
    ) == [
        (None, FOOTER, 1, "mine"),
        (1, FOOTER, 1, "mine"),
        (1, FOOTER, 1, "mine"),
        (2, "a", 2, "mine"),
        (2, "b", 2, "mine"),
        (3, None, 1, "mine"),
    ]
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
