import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from starcast.llm.queries import read_table
from starcast.storage.scratch import materialize
from tests.llm.corpus import generate_text
from tests.support import collect_sorted_rows

FOOTER = "Subscribe to our newsletter"
PASSAGE = generate_text(80, "passage")


def write_corpus(data_dir, texts: list[str | None], good: int) -> str:
    documents = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "kept": pa.array(["mine"] * len(texts), pa.string()),
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
    }
    labels = {
        "doc_id": documents["doc_id"][:good],
        "quality": pa.array([1] * good, pa.int32()),
    }
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    expected = {n: generate_text(300, n) for n in range(60)}
    expected[1] += f"\n{FOOTER}"
    expected[2] += f" {PASSAGE}"
    # Synthetic low-quality and duplicate documents.
    injected_docs = {
        60: "$$$ WIN !!! " * 200,
        61: None,
        62: f"{generate_text(90, 62)}\n{FOOTER}",
        63: expected[3].replace(" ", "  "),
        64: f"{generate_text(90, 64)} then {PASSAGE}",
        65: PASSAGE,
    }
    expected |= injected_docs
    stage_changes = [
        {60: None, 61: None},
        {62: generate_text(90, 62)},
        {63: None},
        {64: f"{generate_text(90, 64)} then ", 65: None},
    ]
    data_dir = write_corpus(tmp_path, list(expected.values()), good=40)

    documents_df = read_table(spark, data_dir, "documents")
    for (name, stage), changes in zip(
        corpus_pipeline.STAGES[:-1], stage_changes, strict=True
    ):
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        documents_df = materialize(stage(spark, documents_df, data_dir), name)
        assert collect_sorted_rows(documents_df) == [
            (n, text, "mine", len(text)) for n, text in expected.items()
        ], name

    packed_rows = collect_sorted_rows(
        corpus_pipeline.pack_sequences(spark, documents_df, data_dir)
    )
    assert {row[0] for row in packed_rows} == set(expected)
    assert collect_sorted_rows(corpus_pipeline.run(spark, data_dir)) == packed_rows


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], good=0)).collect() == []
    )
