"""Prepare text corpora for language-model training: filter, deduplicate, mix, pack and store.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

- rows with a null id are dropped, and null text is treated as empty;
- texts are never truncated;
- other columns are not read, so their names cannot collide with output columns;
- empty input produces an empty result with the usual schema.
"""
