"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with a ``text`` column and returns it with output columns added. Existing columns pass
through unchanged, unless overwritten by an output column of the same name. Each row is one document. Duplicate rows
are preserved, and empty input produces empty output. Nothing else in the library depends on this package.
"""
