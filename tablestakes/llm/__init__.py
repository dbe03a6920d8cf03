"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames:

* ``tokens``      token counts of whole texts
* ``simhash``     groups of near-duplicate texts by 64-bit fingerprints
* ``archive``     WARC archives of web pages and their merged capture index
* ``decontam``    benchmark passages inside training texts, substitutions allowed
* ``passages``    repeated lines and sentences removed from all but one text
* ``language``    language of a text by compression
* ``urls``        allow and block rules for URLs
* ``perplexity``  n-gram language model scores
* ``quality``     learned decision lists over text statistics
* ``mixing``      sources repeated or thinned to target weights
* ``spelling``    misspelled words and their usual form
* ``token_files`` token ids in binary files that can be read in part
* ``lexical``     the best texts for each of a set of queries

``words``, ``components`` and ``columns`` are shared helpers; ``queries`` applies
every operator to a folder of tables.
"""
