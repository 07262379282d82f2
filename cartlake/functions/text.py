"""Text normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    java_method,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

from cartlake.functions import ColumnOrName, as_column


def _normalize_unicode(text: ColumnOrName, method: str) -> Column:
    """Normalize Unicode by calling ICU. Spark has no built-in function for this, but bundles ICU for collations."""
    text = as_column(text)
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit(method), text, lit(False)
    )
    return when(text.isNotNull(), normalized)


def normalize_label(text: ColumnOrName) -> Column:
    """Trim and lowercase a label, such as a status or type."""
    return lower(trim(text))


def spelling_key(text: ColumnOrName) -> Column:
    """Build a matching key for a name that ignores case, accents, Unicode form and extra whitespace."""
    unaccented = lower(
        regexp_replace(_normalize_unicode(text, "decompose"), r"\p{M}+", "")
    )
    return trim(regexp_replace(unaccented, r"\s+", " "))


def words(text: ColumnOrName) -> Column:
    """Tokenize the text into lowercase, NFC-normalized runs of letters."""
    return regexp_extract_all(
        lower(_normalize_unicode(text, "compose")), lit(r"\p{L}+"), 0
    )
