"""Text corpus preprocessing for language model training.

A *documents* table has an integer `doc_id`, a `text` and any number of other columns. Unless
documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string, and empty input produces an empty result.
- Texts are never truncated, regardless of length.
- Every row gets a result, including duplicate rows. Rows that share an id count as one document.
- Rows with a null id pass through deduplication and are never matched as duplicates.
- Extra columns never affect results. A column with the same name as an output is overwritten.
"""
