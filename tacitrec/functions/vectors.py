"""Vector arithmetic on fixed-length array columns.

Sums are accumulated left to right in double precision. Results are bit-identical to
:func:`tacitrec.kernels.vectors.ordered_dot`, so ties are broken consistently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unrolled sum stays in generated code and is over twice as fast as a loop. Above this rank,
# however, the generated method is too large for the JVM to compile.
_MAX_UNROLLED_RANK = 16


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two array columns, or null if either is null."""
    if not 0 < rank <= _MAX_UNROLLED_RANK:
        products = F.zip_with(
            left, right, lambda a, b: a.cast("double") * b.cast("double")
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    terms = (
        f"double(get({left}, {i})) * double(get({right}, {i}))" for i in range(rank)
    )
    return F.expr(" + ".join(terms))


def l2_norm(vector_col: str, rank: int) -> Column:
    """Return the Euclidean norm of an array column."""
    return F.sqrt(dot(vector_col, vector_col, rank))
