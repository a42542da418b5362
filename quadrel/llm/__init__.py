"""Corpus preprocessing for language model training: cleaning, deduplication, data selection and tokenisation.

Unless documented otherwise, all operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Each input row produces one output row, including duplicate rows and rows with a null id.
- Empty input produces an empty result with the usual output schema.
- Extra input columns are ignored or passed through. Any that share a name with an output column are overwritten.
"""
