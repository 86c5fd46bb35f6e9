"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents: finding secrets
(``secrets``), near and exact duplicates (``simhash``, ``exact``), repeated
lines (``lines``), low-quality text (``quality``), languages (``language``),
personal data (``pseudonyms``) and licences (``licences``), and turning text
into training input (``pieces``, ``packing``).  ``queries`` applies them to a
folder of tables.
"""
