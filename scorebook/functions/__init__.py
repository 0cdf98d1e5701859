"""Column expressions: name cleaning, contest-text parsing, seasons, rounding.

Everything here builds ``pyspark.sql.Column`` values from built-in functions,
so it runs inside whole-stage code generation on the JVM.
"""
from scorebook.functions.rounding import rate, share_2dp, whole
from scorebook.functions.text import clean_name, fold_name, squeeze_name

__all__ = ["clean_name", "fold_name", "squeeze_name", "rate", "share_2dp", "whole"]
