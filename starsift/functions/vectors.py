"""Operations on fixed-length arrays of doubles, unrolled into element-wise SQL expressions.

Unrolled arithmetic benefits from whole-stage codegen, whereas Spark interprets higher-order array
functions. Building each expression as a SQL string takes one JVM call instead of hundreds.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sql_double(value: float) -> str:
    """Format a SQL double literal. Without the ``D`` suffix, Spark would parse it as a decimal."""
    return f"{float(value)!r}D"


def array_of(elements: Iterable[str]) -> Column:
    """Build an array column from SQL expressions, which may be aggregates."""
    return expr(f"array({', '.join(elements)})")


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns."""
    return expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(length)))


def hashed_noise(key: str, length: int, seed: int, scale: float = 1.0) -> Column:
    """Generate uniform noise between -`scale` and `scale`, deterministic for a key and seed."""
    multiplier = sql_double(scale / 2**63)
    return array_of(
        f"xxhash64({key}, {seed}, {i}) * {multiplier}" for i in range(length)
    )
