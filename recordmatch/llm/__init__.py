"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (or web pages):

* :mod:`substring_dedup` - repeated word passages, compared where recompression points
* :mod:`suffix_dedup` - repeated byte strings, compared by names of doubling length at sampled places
* :mod:`token_files` - token ids in Arrow files with fixed-length sequences
* :mod:`packing` - best-fit packing of documents into sequences
* :mod:`search` - exact BM25 top-k with block-max pruning
* :mod:`simhash` - near-duplicates within a Hamming radius
* :mod:`quality_model` - discriminant quality scores
* :mod:`html_text` - main text of web pages
* :mod:`repetition` - quality rules on repeated passages
* :mod:`mixing` - source mixing by Poisson replication
* :mod:`importance` - documents drawn for their likeness to a target set
* :mod:`conversations` - repair of conversations by parsing with edits
* :mod:`line_dedup` - lines that many documents share, found through levelled runs of hashes

:mod:`jobs` applies them to a folder of tables.
"""
