"""Prepare text corpora for language models: clean, deduplicate, search, mix, pack and store.

Nothing else in the library depends on this package. Its operators share these conventions:

- Documents have an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
- Words are delimited by ASCII whitespace: space and the control characters from tab to carriage
  return.
- Texts are never truncated, regardless of length.
- Operators read only the columns they specify, so other columns can have any name.
- Empty input produces an empty result with the usual schema.
"""
