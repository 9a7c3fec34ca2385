"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package, so it can be omitted from an installation.
Operators take a DataFrame with ``doc_id`` and ``text`` columns and ignore all other columns,
regardless of name. Columns added by an operator overwrite existing columns with the same names.
"""
