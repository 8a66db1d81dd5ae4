"""Operators that prepare text, conversations and vectors for language-model training.

Every module holds one operator with its general interface and one ``*_job``
function that applies it to a whole table of a folder.
"""
