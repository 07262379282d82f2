"""City name standardization and misspelling detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit

from cartlake.functions.text import spelling_key
from cartlake.operators.joins import lookup_join
from cartlake.operators.ordering import ordered_scan
from cartlake.sinks.scratch import materialize

_CITY_KEY_COLUMNS = ("customer_state", "city_key")


def _count_spellings(customers: DataFrame) -> DataFrame:
    spelling_counts = customers.groupBy("customer_state", "customer_city").agg(
        count("*").alias("n_rows")
    )
    return spelling_counts.withColumn("city_key", spelling_key("customer_city")).filter(
        "city_key != ''"
    )


def standardize_cities(customers: DataFrame) -> DataFrame:
    """Map each spelling of a city to its most common spelling within the same state."""
    spellings = materialize(_count_spellings(customers))
    most_common = expr(
        "min(struct(-n_rows, customer_city)).customer_city AS standard_city"
    )
    mapped = lookup_join(
        spellings,
        spellings.groupBy(*_CITY_KEY_COLUMNS).agg(most_common),
        _CITY_KEY_COLUMNS,
        match_nulls=True,
    )
    return mapped.select(
        "customer_state", "customer_city", "city_key", "standard_city", "n_rows"
    )


def find_misspelled_cities(customers: DataFrame, min_ratio: int = 5) -> DataFrame:
    """Find cities at Levenshtein distance 1 from a city in the same state that is at least ``min_ratio`` times as common.

    Avoids pairwise comparison: two distinct names are one edit apart if and only if splitting each around a character
    (which is dropped) or at a gap between characters yields the same prefix and suffix. Prefixes and suffixes are
    hashed with a cumulative XOR, so the cost per name is linear in its length.
    """
    city_counts = (
        _count_spellings(customers)
        .groupBy(*_CITY_KEY_COLUMNS)
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    frequency_order = [-col("n_rows"), "city_key", "customer_state"]
    cities = materialize(
        ordered_scan(city_counts, [], frequency_order, running={"rank": lit(1)})
    )
    patterns = materialize(_build_edit_patterns(cities))

    pattern_keys = ("beginning", "end")
    top_per_pattern = patterns.groupBy(*pattern_keys).agg(
        F.min("rank").alias("leader"), F.max("n_rows").alias("likely_rows")
    )
    candidates = lookup_join(patterns, top_per_pattern, pattern_keys).filter(
        f"likely_rows >= {min_ratio} * n_rows"
    )
    best_matches = cities.join(
        candidates.groupBy("rank").agg(F.min("leader").alias("leader")), "rank"
    )
    corrections = cities.selectExpr(
        "rank AS leader", "city_key AS likely_key", "n_rows AS likely_rows"
    )
    return lookup_join(best_matches, corrections, "leader").select(
        *_CITY_KEY_COLUMNS, "n_rows", "likely_key", "likely_rows"
    )


def _build_edit_patterns(cities: DataFrame) -> DataFrame:
    """Hash the state and prefix (``beginning``) and the suffix (``end``) around each character and gap of a name.

    Each character is hashed with its offset from the start of the name for prefixes, and from the end for suffixes.
    City keys never contain tabs, so a tab is appended as a sentinel for the final gap.
    """
    with_length = cities.selectExpr(
        "*", "length(city_key) AS size", "xxhash64(customer_state) AS state"
    )
    explode_expr = "posexplode(split(city_key || '\\t', '')) AS (place, letter)"
    chars = with_length.selectExpr("rank", "n_rows", "size", "state", explode_expr)
    char_hashes = chars.selectExpr(
        "*",
        "xxhash64(place, letter) AS forward",
        "xxhash64(size - place, letter) AS backward",
    )
    city_window = Window.partitionBy("rank").orderBy("place")
    cumulative_hashes = char_hashes.withColumns(
        {
            "forward_sum": bit_xor("forward").over(city_window),
            "backward_sum": bit_xor("backward").over(city_window),
            "whole": bit_xor("backward").over(
                city_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    suffix_expr = (
        "explode(array(whole ^ backward_sum, whole ^ backward_sum ^ backward)) AS end"
    )
    return cumulative_hashes.selectExpr(
        "rank", "n_rows", "state ^ forward_sum ^ forward AS beginning", suffix_expr
    )
