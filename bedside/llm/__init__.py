"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ``lang``,
``source``, ...). ``bedside.llm.queries`` applies them to whole tables with production
parameters.
"""
