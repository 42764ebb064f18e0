"""Array and numeric column expressions used by the feature and scoring jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def argmax(c: str | Column) -> Column:
    """0-based position of the first largest element of a numeric array."""
    a = _col(c)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def one_hot(label: str | Column, n: int, dtype: str = "float") -> Column:
    """Full-width indicator array: 1 at position ``label``, 0 elsewhere."""
    lab = _col(label)
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.when(i == lab, F.lit(1.0)).otherwise(F.lit(0.0)).cast(dtype),
    )


def scale_tensor(c: str | Column, divisor: float = 255.0, dtype: str = "float") -> Column:
    """Divide every element by ``divisor`` and cast to ``dtype`` (32-bit float by default)."""
    return F.transform(_col(c), lambda x: (x / F.lit(divisor)).cast(dtype))


def has_shape(c: str | Column, *shape: int) -> Column:
    """True when the flat array holds exactly prod(shape) values (false for null)."""
    size = 1
    for s in shape:
        size *= s
    return F.coalesce(F.size(_col(c)) == F.lit(size), F.lit(False)) & _col(c).isNotNull()


def array_sum(c: str | Column) -> Column:
    """Sum of a numeric array as a double."""
    return F.aggregate(_col(c), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))


def pad_left(c: str | Column, length: int, pad: int = 0) -> Column:
    """Keep the last ``length`` values; put ``pad`` in front of shorter arrays."""
    a = _col(c)
    padded = F.concat(F.array_repeat(F.lit(pad), F.lit(length)), a)
    return F.slice(padded, -length, length)


def probability_columns(c: str | Column, n: int, prefix: str = "p") -> list[Column]:
    """One column per class from a probability array, plus their sum as ``prob_sum``."""
    a = _col(c)
    cols = [a[i].alias(f"{prefix}{i}") for i in range(n)]
    return cols + [array_sum(a).alias("prob_sum")]


def explode_elements(
    df: DataFrame, c: str | Column, out: str, keep: tuple[str, ...] = (), position: str | None = None
) -> DataFrame:
    """One row per non-null element of an array column, with ``keep`` columns beside it.

    Built on the outer form of explode followed by a null filter.  The plain
    form lets the optimizer add a ``size(array) > 0`` filter below the
    generator and push it down to the scan, so an array computed from text
    (a tokeniser) is evaluated twice - and the first time before any
    repartition that spreads the rows.
    """
    gen = F.posexplode_outer(_col(c)).alias(position, out) if position else F.explode_outer(_col(c)).alias(out)
    return df.select(*[F.col(k) for k in keep], gen).where(F.col(out).isNotNull())
