"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenization and packing.

Documents are rows with a `text` column. Some operators also require `doc_id`, `lang` or `source`, as documented.
Nothing else in the library depends on this package.
"""
