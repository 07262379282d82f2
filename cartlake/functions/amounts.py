"""Column expressions for monetary amounts, which arrive as doubles that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, signum, when

from cartlake.functions import ColumnOrName, as_column

HALF_A_CENT = 0.005

# Slightly above 100 to offset floating-point error: 1.005 is stored as 1.00499999999999989 but must still round up.
_CENTS_PER_UNIT = 100 * (1 + 2**-51)


def is_finite(amount: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(amount) < math.inf


def finite_or_null(amount: ColumnOrName) -> Column:
    """Return the amount if it is finite, otherwise null."""
    return when(is_finite(amount), as_column(amount))


def positive_or_null(amount: ColumnOrName) -> Column:
    """Return the amount if it is finite and positive, otherwise null."""
    amount = as_column(amount)
    return when((amount > 0) & (amount < math.inf), amount)


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: sum the finite amounts, returning 0 if there are none."""
    return coalesce(F.sum(finite_or_null(amount)), lit(0.0))


def cents(amount: ColumnOrName) -> Column:
    """Convert to integer cents, rounding half away from zero. Null and non-finite amounts become 0."""
    amount = finite_or_null(amount)
    return coalesce(
        (amount * _CENTS_PER_UNIT + signum(amount) * 0.5).cast("long"), lit(0)
    )


def money_ratio(amount: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``amount / denominator``, or null if the denominator is zero within rounding error (half a cent)."""
    return when(
        F.abs(denominator) > HALF_A_CENT, as_column(amount) / as_column(denominator)
    )
