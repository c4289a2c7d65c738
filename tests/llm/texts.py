"""Synthetic texts and DataFrame helpers for the tests."""

import re
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "a",
    "It's  they're\n\nwe'll 'd x's's !'s ",
    "İSTANBUL ΟΔΟΣ Straße é K 中文字 😀😀 ²½",
    "nul\0byte\x1c\x85\xa0　wide ",
    "<|endoftext|> a  <|endoftext|><|startoftext|>b <|ENDOFTEXT|> <|endof",
    "aaaaaaa" * 3000,
]
FRAGMENTS = [
    *"a aa s t re ' 's 'll 1 23 ² ! ?! é é İ Σ 中 😀 \0 \U000e0100".split(" "),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|end", "oftext|>"),
    *(" ", " ", "  ", "\n", "\t", "\xa0", "　", "\x85", "\x1c", "᠎"),
]


def make_words(seed: int, n_words: int) -> list[str]:
    """Generate seeded random words with a low probability of duplicates."""
    rng = Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n_words)]


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the named columns, plus a fixed set with error-prone names or types."""
    edge_case_columns = {
        "a.b": lit(1),
        "record": lit(2),
        "salt": lit(3),
        "pairs": create_map(lit(1), lit(2)),
    }
    return df.withColumns(dict.fromkeys(column_names, lit("clash")) | edge_case_columns)


def collect_sorted(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def stored(data_dir: str, table_name: str = "documents") -> list[dict]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()
