"""Secret scanning that uses corpus-wide ownership counts to distinguish live credentials from examples.

A value shared by many owners was copied from documentation or a template. A high-entropy value with a single owner,
in any number of repositories, is probably live. The scan outputs only hashes, never the values themselves. It runs
entirely in Spark SQL, and the texts are read once and never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    log2,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cartlake.functions import ColumnOrName, as_column
from cartlake.llm.corpus import deduplicate_by_id, text_or_empty
from cartlake.llm.expressions import SpanDetector, find_spans, let
from cartlake.operators.joins import lookup_join
from cartlake.sinks.scratch import materialize

_ASSIGNMENT_PREFIX = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
)

# Matches from these detectors are always reported.
HIGH_CONFIDENCE_DETECTORS = (
    SpanDetector(
        "assign",
        _ASSIGNMENT_PREFIX + r"[A-Za-z0-9+/_.=-]+",
        "[:=]",
        lambda value: F.length(_extract_secret(value)) >= 6,
    ),
    SpanDetector("access", r"AKIA[A-Z0-9]{16,}"),
    SpanDetector("hex", r"[0-9a-f]{24,}"),
)

# Published token formats and generic patterns. Matches are reported unless classified as example or weak.
CANDIDATE_DETECTORS = (
    SpanDetector(
        "service_token",
        r"\b(?:gh[opsur]_|glpat-|xox[abprs]-|[sr]k_live_|AIza|hf_|npm_)[\w-]{20,}",
        r"[_-]|AIza",
    ),
    SpanDetector("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}", "eyJ"),
    SpanDetector(
        "private_key",
        r"-----BEGIN [A-Z\x20]{0,16}PRIVATE KEY-----[A-Za-z0-9+/=\s]{32,}",
    ),
    SpanDetector("url_password", r"(?<=://)[^\s/:@]++:[^\s/@]{4,}+(?=@)", "://"),
    SpanDetector("bearer", r"(?<=Bearer\x20)[\w.~+/-]{20,}=*", "Bearer"),
)

_PLACEHOLDER = r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|x{6}"


def scan_secrets(
    docs: DataFrame,
    owner: ColumnOrName = "source",
    repository: ColumnOrName = "doc_id",
    example_owners: int = 3,
    live_bits: float = 32.0,
) -> DataFrame:
    """Return each document's ``doc_id`` and the ``spans`` of its secrets, ordered by start and then by detector.

    Each span has a ``kind``, ``start`` and ``end`` (code points, end exclusive), a ``certain`` flag for high-confidence
    detectors, the value's ``secret_sha256``, ``n_repositories`` and ``n_owners``, and a ``verdict``:

    - ``example``: the value has at least ``example_owners`` owners, or looks like a placeholder;
    - ``weak``: the value has fewer than ``live_bits`` bits of entropy;
    - ``live``: everything else.

    A null owner or repository counts as one additional distinct value. Null or empty texts have no spans, and texts
    are scanned in full regardless of length. Null and duplicate IDs are handled by ``deduplicate_by_id``. Other
    columns are ignored, and empty input returns no rows.
    """
    ownership_cols = [
        as_column(owner).alias("owner"),
        as_column(repository).alias("repository"),
    ]
    candidates = transform(
        find_spans(text_or_empty(), HIGH_CONFIDENCE_DETECTORS + CANDIDATE_DETECTORS),
        _hash_secret_span,
    )
    scanned_df = materialize(
        deduplicate_by_id(docs).select(
            "doc_id", *ownership_cols, candidates.alias("candidates")
        )
    )
    matches_df = scanned_df.select(
        "doc_id", "owner", "repository", inline("candidates")
    )

    verdict = (
        when((col("n_owners") >= example_owners) | col("placeholder"), "example")
        .when(col("bits") < live_bits, "weak")
        .otherwise("live")
    )
    classified_df = lookup_join(
        matches_df, count_repos_and_owners(matches_df), "secret_sha256", "inner"
    ).withColumn("verdict", verdict)
    span = struct(
        "start",
        "finder",
        "end",
        "kind",
        "certain",
        "secret_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    spans_df = (
        classified_df.filter("certain OR verdict = 'live'")
        .groupBy("doc_id")
        .agg(collect_list(span).alias("spans"))
    )
    sorted_spans = transform(sort_array("spans"), lambda x: x.dropFields("finder"))
    return (
        scanned_df.select("doc_id")
        .join(spans_df, "doc_id", "left")
        .withColumn("spans", coalesce(sorted_spans, array()))
    )


def count_repos_and_owners(matches_df: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per ``secret_sha256``. Each level is pre-aggregated before its shuffle."""
    repos_df = matches_df.select("secret_sha256", "owner", "repository").distinct()
    owners_df = repos_df.groupBy("secret_sha256", "owner").count()
    return owners_df.groupBy("secret_sha256").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )


def _extract_secret(value: Column) -> Column:
    """Strip the assignment prefix from a match, so that a secret has the same hash wherever it appears."""
    return regexp_replace(value, "^" + _ASSIGNMENT_PREFIX, "")


def _hash_secret_span(span: Column) -> Column:
    secret = _extract_secret(span["value"])
    return struct(
        *(span[name].alias(name) for name in ("start", "finder", "end", "kind")),
        (span["finder"] < len(HIGH_CONFIDENCE_DETECTORS)).alias("certain"),
        sha2(secret, 256).alias("secret_sha256"),
        secret.rlike(_PLACEHOLDER).alias("placeholder"),
        let(secret, _entropy_bits).alias("bits"),
    )


def _entropy_bits(secret: Column) -> Column:
    """Return the total entropy in bits: the length times the per-character Shannon entropy."""
    length = F.length(secret)
    char_counts = transform(
        array_distinct(split(secret, "")),
        lambda char: length - F.length(replace(secret, char)),
    )
    return aggregate(
        char_counts,
        lit(0.0),
        lambda acc, n: acc + n * log2(length / greatest(n, lit(1))),
    )
