"""Corpus loading and the ``doc_id`` handling shared by cross-document operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    length,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
)

from cartlake.sinks.folder import Folder
from cartlake.sources.exports import export_path

# Default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20
# Prime, so that IDs with any stride are spread across all bits. The bitmap has at most 2 ** 20 64-bit words.
_BITMAP_BITS = 67_108_859


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table. A single small file is repartitioned, as text costs far more to process than to shuffle."""
    path = export_path(data_dir, table)
    df = spark.read.parquet(path)
    location = Folder(spark, path)
    if location.is_file() and location.n_bytes() <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so that input columns cannot collide with intermediate ones."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``.

    Rows with a null ``doc_id`` are dropped. Among duplicates, a row with the lexicographically greatest text is kept.
    Texts are shuffled only if a check on the IDs alone finds duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    return (
        docs.groupBy("doc_id")
        .agg(max_by(struct("*"), text_or_empty()).alias("row"))
        .select("row.*")
    )


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` may be in ``ids`` and those whose ID is definitely not.

    Only the first group needs to be shuffled for a join with ``ids``. Membership is tested against a fixed-size
    broadcast bitmap, whose false positive rate grows with the number of IDs.
    """

    def get_word_and_mask(df: DataFrame) -> tuple[Column, Column]:
        bit_index = pmod(df["doc_id"].cast("long"), _BITMAP_BITS)
        return shiftright(bit_index, 6), call_function(
            "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
        )

    word_index, bit_mask = get_word_and_mask(ids)
    bitmap = broadcast(
        ids.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    word_index, bit_mask = get_word_and_mask(docs)
    is_set = (word_index == bitmap["word"]) & (bit_mask.bitwiseAND(bitmap["bits"]) != 0)
    return docs.join(bitmap, is_set, "left_semi"), docs.join(
        bitmap, is_set, "left_anti"
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column is present."""
    updated_df = docs.withColumn("text", text)
    return (
        updated_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else updated_df
    )
