"""Synthetic test documents: text in artificial languages and a range of edge-case records."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeferry.sources.literals import local_rows

SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": "ka ri to nu sel vak om hy".split(),
    "south": "be lla zo qui dre fu gna pe".split(),
    "east": "да ли но сту вер мы ко же".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    label key count row row_key kept score words chunk copies n_rows node digest rate group start length ids document
    n_tokens bucket _salt _weight _block held_out""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 34 !!",
    "one",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}here\x1f\x85 nul\x00byte",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}İstanbul ΟΔΟΣ 😀😀 漢字",
    "x" * 3000,
    "the <|endoftext|> mark, it's",
]


def generate_text(seed: int, num_words: int = 120, language: str = "north") -> str:
    rng = random.Random(f"{language} {seed}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_records(
    texts: list[str | None], first_id: int = 0, **overrides: str | None
) -> list[dict]:
    defaults = {"lang": "north", "source": "web"}
    return [
        {"doc_id": doc_id, "text": text} | defaults | overrides
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_records() -> list[dict]:
    """Return records with edge-case texts, a very long text, nulls in each column, a duplicate row and a reused ID."""
    return [
        *make_records([*EDGE_CASE_TEXTS, generate_text(-1, 200_000)], 9000),
        *make_records([generate_text(-2)], 9100, lang=None, source=None),
        *make_records([generate_text(-3)], 9101) * 2,
        *make_records([generate_text(-4)], 9102),
        *make_records([generate_text(-5)], 9102),
        {"doc_id": None, "text": generate_text(-6), "lang": "north", "source": "web"},
    ]


def make_documents_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Build a multi-partition DataFrame from ``records``, adding columns that collide with internal column names."""
    df = local_rows(spark, records, SCHEMA).coalesce(3)
    return df.withColumns({name: lit("clash") for name in CLASHING_COLUMNS})


def read_records(folder: str | Path, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()
