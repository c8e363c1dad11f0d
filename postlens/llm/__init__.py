"""Operators that turn a web crawl into training data for language models.

Nothing else in the library depends on this package.

All operators treat null text as an empty string and accept empty DataFrames. Columns added by an
operator overwrite input columns of the same name, and all other columns pass through.
"""
