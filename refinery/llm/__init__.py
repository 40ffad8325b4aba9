"""Preparation of text corpora for language-model training: filtering, deduplication, mixing, packing and storage.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and whatever
else it names) and leaves columns it does not know alone. The jobs in
:mod:`refinery.llm.jobs` apply them to stored tables.
"""
