"""Operators that prepare a text corpus for training language models.

Operators take documents with an integer ``doc_id`` column and a ``text`` column. Both may contain
nulls and duplicates. When input columns are passed through, an output column overwrites any input
column of the same name; no other column names are reserved. Malformed UTF-8 is decoded as the
Unicode replacement character.
"""
