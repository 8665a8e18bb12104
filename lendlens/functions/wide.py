"""Whole-stage codegen workaround that keeps wide projections fast."""

from pyspark.sql import Column
from pyspark.sql.functions import exists, lit, when


def unfused(column: Column) -> Column:
    """Exclude the column's projection from whole-stage codegen without changing its value.

    Whole-stage codegen puts a projection into one Java method. The JVM does not JIT-compile
    methods over 8,000 bytes, which makes a very wide projection about five times slower. Spark
    compiles a projection containing a lambda separately, in small methods, so this wraps the
    column in an always-true ``exists`` condition. No session config change is needed.
    """
    return when(exists(lit([True]), lambda value: value), column)
