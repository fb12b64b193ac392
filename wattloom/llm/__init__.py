"""Prepare text corpora for training language models: filter, deduplicate, mix and tokenise.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and follow these conventions:

- Null text is treated as an empty string. A *word* is a run of characters other than ASCII whitespace.
- Texts are never truncated. Task memory scales with the longest text, not with the size of the corpus.
- Results are added as columns, overwriting input columns of the same name. Other columns pass through.
- Row-level operators return a result for every row, including duplicates and rows with null ids.
- Cross-document operators first apply `corpus.deduplicate_by_doc_id`, which drops rows with a null id
  and keeps one row per id.
- Empty input produces an empty result with the usual output schema.
"""
