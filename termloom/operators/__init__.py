"""DataFrame transformations.

Most operators share three schemas:

* a *corpus* has ``doc`` and ``text``; a document may span any number of rows;
* *counts* have one row per ``doc`` and ``term``, with the occurrence count ``n``;
* *scores* are counts with a ``tfidf`` column.
"""
