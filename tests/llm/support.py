"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.expressions import WORD_PATTERN

_SYLLABLES = "ka lo mi ren sta vor ul ne ti ba schu é or win de pla".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """key words lines hash size score kept spans sections found scope rank copies
    identity fingerprint label keeper features trusted cut repeated counts given both row n_tokens
    n_words token_ids decoded removed redacted length target draw col _carried_0 _rank
    good held_out padded odd.name""".split()
)


def prose(seed: int, words: int) -> str:
    """Generate sentences and lines of synthetic words with a long-tailed frequency distribution."""
    rng, fragments = random.Random(seed), []
    for _ in range(words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3, 4])))
        is_sentence_start = not fragments or "." in fragments[-1]
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        fragments.append((word.capitalize() if is_sentence_start else word) + separator)
    return "".join(fragments).strip()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by corrupting synthetic prose in one of three ways."""
    tokens = prose(seed, words).split()
    return [
        " ".join(word + "###" for word in tokens),
        " ".join(word.upper() + "!!" for word in tokens),
        " | ".join(tokens),
    ][seed % 3]


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul ſ K no break spaces\u0085here\x1c\x00",
    "😀 漢字かな é 👩‍👩‍👧 ﻿mark 𝒳𝒴",
    "it's they'LL  we've\n\n\n  12345 3.14 <|endoftext|>   ",
]


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return null, empty, unusual and very long texts, a duplicate row, and null and extreme IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(-1, 70_000)], first_id))
    duplicate_row = (first_id + 50, prose(900_001, 60))
    boundary_rows = [(None, prose(900_002, 60)), (-(2**63), "low"), (2**63 - 1, "high")]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id + 50, prose(900_003, 60)),
        *boundary_rows,
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], parts: int = 3
) -> DataFrame:
    """Build a DataFrame with the corpus schema from (doc_id, text) or (doc_id, text, source) rows."""
    ids, texts, sources = ([(*row, "web")[i] for row in rows] for i in range(3))
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array([None] * len(rows), pa.string()),
            "source": pa.array(sources, pa.string()),
            "n_chars": pa.array(
                [None if text is None else len(text) for text in texts], pa.int64()
            ),
        }
    )
    return spark.createDataFrame(table).repartition(parts)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each conflicting column that is missing, filled with the sentinel value "mine"."""
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.select("*", *[F.lit("mine").alias(name) for name in missing_columns])


def assert_extra_columns_preserved(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    row = result_df.first().asDict()
    assert len(row) == len(result_df.columns)
    assert {name for name in CONFLICTING_COLUMN_NAMES if row[name] != "mine"} == set(
        overwritten_columns
    ) & set(CONFLICTING_COLUMN_NAMES)


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
