"""Text corpus preprocessing for LLM training: filtering, deduplication, scoring, mixing and encoding.

Operators are functions over DataFrames, and :mod:`fleetlens.llm.queries` applies them to a directory of tables.
Nothing else in fleetlens depends on this package. Unless an operator documents otherwise:

- null text is treated as empty, and words are delimited by ASCII whitespace;
- texts are never truncated, regardless of length;
- duplicate rows are preserved, and empty input returns an empty result with the usual schema;
- output columns overwrite input columns of the same name, and all other input columns are unchanged.
"""
