"""Small test corpora. All text is synthetic."""

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerflow.llm.columns import WORD_PATTERN

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = """row row_key host words line removed kept size source_size copies origin target
    text_hash fingerprint hub bucket n digest ids start spans score label rank odd.name""".split()

_SYLLABLES = "ka lo mi ren tas vu pel dor sha ne gri om bef ul zi".split()


def make_doc(
    doc_id: int | None, text: str | None, source: str | None = "web", lang="en"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def prose(seed: object, n_words: int = 80) -> str:
    rng = Random(str(seed))
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def make_edge_case_docs() -> list[dict]:
    """Build rows with nulls in each column, empty and very long text, and duplicate texts/rows."""
    return [
        make_doc(7, prose(1)),
        make_doc(7, prose(1)),
        make_doc(-3, prose(1), source=None),
        make_doc(0, None, lang=None),
        make_doc(1, ""),
        make_doc(2, " \t\r\n\x0b\x0c"),
        make_doc(None, prose(2), source="books"),
        make_doc(
            3,
            "Ünï-códe İstanbul ΟΔΟΣ 漢字 \U0001f600 it's\n\n<|endoftext|>  x\x00y\xa0z ",
        ),
        make_doc(4, prose(3, 30_000), source="books"),
        make_doc(5, "a" * 70_000),
        make_doc(2**62, "1234 -- 5678", source=""),
    ]


def make_docs_df(
    spark: SparkSession, rows: list[dict], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).coalesce(
        partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"extra {name}") for name in CLASHING_NAMES})


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_table(data_dir: Path, table_name: str, table: pa.Table) -> str:
    pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def run_sql(sql: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{data_dir}/{table_name}.parquet')"
        )
        return conn.sql(sql).to_arrow_table()
