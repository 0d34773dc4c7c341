"""LLM training data preparation: extraction, filtering, deduplication, scoring, search and tokenization.

Documents are rows with an integer ``doc_id`` and a ``text``; vectors are rows with an integer ``vec_id`` and an
``embedding``. The rest of the library does not depend on this package.
"""
