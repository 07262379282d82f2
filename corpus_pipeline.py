"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cartlake.llm import jaccard, packing, pii, quality, repeats
from cartlake.llm.corpus import read_corpus, get_tokenizer_path
from cartlake.llm.queries import BYTE_BPE_FILE
from cartlake.session import tuned
from cartlake.sinks.scratch import materialize, workspace

# Any 51-word passage exceeds this length, while stock phrases and one-line notices stay below it.
PASSAGE_BYTES = 100


@tuned
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


@tuned
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Ids are unique after this stage: null ids are dropped, and for duplicate ids the text that sorts last is kept.
    """
    return jaccard.drop_near_duplicates(docs, n_words=5, percent=80)


@tuned
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each repeated passage only in the first document containing it, and drop documents with no words left."""
    return repeats.remove_repeats(docs, PASSAGE_BYTES).filter(
        col("text").rlike(quality.WORD)
    )


@tuned
def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data by the name of its kind. Every row stays, and null texts stay null."""
    return pii.redact_pii(docs)


@tuned
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 1,024-token sequences. Return one row per segment, with token ids and their checksum."""
    return packing.pack_documents(docs, get_tokenizer_path(BYTE_BPE_FILE)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    with workspace(spark) as materialize_temp:
        for _, stage in STAGES[:-1]:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
