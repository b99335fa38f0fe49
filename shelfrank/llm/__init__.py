"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this subpackage. Per-document operators return a struct column, so they need no
shuffle and are unaffected by the names or null values of other columns. Empty input produces empty output. The
remaining operators select only the specified columns and assume integer document ids.
"""
