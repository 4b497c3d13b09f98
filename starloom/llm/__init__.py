"""Operators that turn a text corpus into training data for language models.

Operators take DataFrames with ``doc_id`` and ``text`` columns. They read no other columns unless
documented, so additional columns may have any name. Unless an operator states otherwise:

- Null text is treated as empty, and text is never truncated. Task memory scales with the longest
  text in the task, not with the number of texts.
- A document is identified by its (id, text) pair. Duplicate rows count as one document and all
  get the same result; deduplication filters keep one of them.
- Where order matters, ids sort ascending with nulls last. Ties between different texts with the
  same id are broken by text hash, so results never depend on row order or partitioning.
- Empty input produces an empty result with the usual schema.

Intermediate results that are read twice are stored in the session's shared checkpoint directory,
so losing an executor only requires rerunning its in-flight tasks.
"""
