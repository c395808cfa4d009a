"""Text corpus preprocessing for language-model training.

Operators take and return DataFrames. Documents have `doc_id` and `text` columns. Any other column
passes through unchanged, unless an output column of the same name overwrites it.
Nothing else in the library depends on this package.
"""
