"""Text corpus preprocessing for language model training.

Operators read the `doc_id` and `text` columns, plus `lang` and `source` where documented. Operators
that pass other input columns through overwrite any that share a name with an output column.
"""
