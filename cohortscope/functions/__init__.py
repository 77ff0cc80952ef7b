"""Builders for scalar and aggregate expressions, returned as Spark SQL strings.

Many of these expressions repeat over dozens of columns or centroids. A SQL string takes one JVM
call, whereas ``Column`` arithmetic takes one call per operator. Pass the strings to ``selectExpr``,
``where`` or ``F.expr``.
"""
