"""Column expressions shared by operators that do not run Python on executors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def running_totals(lengths: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending to an array copies it, so this uses a scan that doubles its stride on each pass.
    """

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            sums, lambda x, i: F.coalesce(x + F.get(sums, i - stride), x)
        )

    exponents = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(lengths), F.lit(1))).cast("int")
    )
    return F.aggregate(exponents, lengths.cast("array<long>"), scan_step)
