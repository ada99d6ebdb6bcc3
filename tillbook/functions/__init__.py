"""Spark SQL expression builders for safe type coercion, exact monetary arithmetic and null-aware predicates.

Functions take and return SQL strings, the simplest being a column name. Strings can be saved, printed and
compared, need no Spark session, and are sent to the JVM in a single call regardless of length.
"""
