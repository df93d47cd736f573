import numpy as np
import pytest

from starcast.llm.excerpts import explode_shingles
from starcast.llm.passages import WORD_TYPE, PassageRule
from starcast.llm.sieve import Sieve
from starcast.session import create_local_dataframe
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("cells", "most"), [(2**20, 300), (16, 4000)], ids=["roomy", "overfull"]
)
def test_shingle_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, cells, most
):
    monkeypatch.setattr("starcast.llm.sieve._MOST_CELLS", cells)
    words = np.arange(12_000, dtype=WORD_TYPE).reshape(200, 60)
    rows = [
        (n, 0, 5, excerpt.tobytes(), b"\x01" * 60) for n, excerpt in enumerate(words)
    ]
    schema = (
        "doc_id bigint, text_hash bigint, first_word int, words binary, stays binary"
    )
    excerpts_df = create_local_dataframe(spark, rows, schema)
    columns = ["shingle", "doc_id", "place", "context"]
    required_df = explode_shingles(excerpts_df, PassageRule(), columns).filter(
        "doc_id % 3 = 0 AND place < 3"
    )
    filtered_df = explode_shingles(
        excerpts_df, PassageRule(), columns, Sieve.of(required_df.select("shingle"))
    )
    assert set(collect_sorted_rows(required_df)) <= set(
        filtered_rows := collect_sorted_rows(filtered_df)
    )
    assert len(filtered_rows) < most
