"""Column expressions for embeddings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and all its components are finite. Never returns null."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Apply ``floor(scale * x)`` to each component, or return null if the vector is not finite."""
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(vector), quantized)
