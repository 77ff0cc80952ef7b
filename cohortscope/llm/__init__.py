"""Text corpus preprocessing for language model training: filtering, deduplication and tokenisation.

Operators take a DataFrame and return it with output columns added. Input columns pass through
unchanged, unless one has the same name as an output column, in which case it is overwritten.
"""
