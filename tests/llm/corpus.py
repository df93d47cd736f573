"""Small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starcast.session import create_local_dataframe
from tests.support import get_sample_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "Two words",
    "  leading and  trailing   spaces  ",
    "tabs\tand\x0bvertical\x0cfeeds\r\nand returns\r",
    "no-break\u00a0space \u00a0 next\u0085line \u2003em \u3000wide \x1c separator\u2028x",
    "ÄÖÜ İstanbul ǅ ΣΊΣΥΦΟΣ Straße KELVIN \u212a",
    "漢字とかな 😀👍🏽 e\u0301 \U0010ffff",
    "it's they've I'LL 's 'll 12345 3.14 a1b2",
    "nul\x00byte and \ufeff mark ▁ marked▁▁ space \ufffd",
    "special <|endoftext|> tokens<|endoftext|> <s> </s> <unk> <0x41>",
    " " * 70 + "x" + " " * 37,
    "x" * 5000,
]

_SYLLABLES = (
    "an bel cor dun eth fal gim hor ist jun kel lom mur nor ost pra ril sut".split()
)
_STOP_WORDS = "the of and to in".split()


def words(count: int, seed: object) -> list[str]:
    """Generate prose-like words. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(str(seed))
    return [
        (
            rng.choice(_STOP_WORDS)
            if position % 4 == 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )
        for position in range(count)
    ]


def generate_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_documents_df_from_rows(spark, enumerate(texts), num_partitions)


def create_documents_df_from_rows(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, text string").coalesce(
        num_partitions
    )


def read_sample_rows(table_name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_sample_dir(scale)}/{table_name}.parquet").to_pylist()


def read_sample_texts(scale: str = "sf0.001") -> list[str]:
    return [row["text"] for row in read_sample_rows("documents", scale)]


def write_documents(data_dir, texts: list[str | None]) -> str:
    table = pa.table(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    pq.write_table(table, f"{data_dir}/documents.parquet")
    return str(data_dir)


def run_sql(data_dir: str, table_name: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(query).to_arrow_table()
