"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "spans count size keys start removed fingerprint n_words ids component_id row word bits".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "a b",
    "\x00",
    "﻿É😀 é 中文 ß",
    "a\r\nb\n\n\nb\r\n",
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples, plus ``CONFLICTING_COLUMNS``."""
    rows = [(*row, None)[:3] for row in rows]
    table = pa.table(
        {
            "text": pa.array([row[1] for row in rows], pa.string()),
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "source": pa.array([row[2] for row in rows], pa.string()),
            "n_chars": pa.array(
                [row[1] and len(row[1]) or None for row in rows], pa.int64()
            ),
            **{
                name: pa.array([name] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(os.path.join(sample_dir, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def write_corpus(corpus_dir, texts: dict[int, str | None]) -> str:
    """Write the texts to ``documents.parquet`` in the jobs' input format and return the directory path."""
    table = pa.table(
        {
            "doc_id": pa.array(texts, pa.int64()),
            "text": pa.array(texts.values(), pa.string()),
            "source": pa.array(
                [f"source{doc_id % 4}" if doc_id % 5 else None for doc_id in texts],
                pa.string(),
            ),
            "n_chars": pa.array(
                [len(text or "") for text in texts.values()], pa.int64()
            ),
        }
    )
    pq.write_table(table, os.path.join(corpus_dir, "documents.parquet"))
    return str(corpus_dir)


def random_words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeéfghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def random_text(n_words: int, seed: int) -> str:
    return " ".join(random_words(n_words, seed))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["the", "of", f"new{seed}"])
    return " ".join(words)


def random_concatenations(
    fragments: list[str], n_texts: int, max_fragments: int
) -> list[str]:
    """Concatenate fragments at random to fuzz boundary cases that natural text would not cover."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(n_texts)
    ]


def assign_doc_ids(
    texts: Iterable[str | None], start_id: int = 10**12
) -> dict[int, str | None]:
    return dict(enumerate(texts, start_id))
