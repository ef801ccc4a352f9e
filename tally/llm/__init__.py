"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames, and the job
that applies it to a folder of tables:

* ``ngram_join``: documents linked by shingle similarity, and their groups
* ``repeated_passages``: long passages that occur more than once
* ``language``: language identification
* ``vector_search``: exact nearest vectors by inner product
* ``personal_data``: spans of personal data
* ``token_counts``: exact token counts of long texts
* ``decontamination``: documents that hold benchmark passages
* ``line_dedup``: lines that repeat earlier lines, exactly or nearly
* ``byte_bpe``: byte-level BPE encoding and decoding
* ``toxicity``: toxicity scores

``column_maps``, ``word_hashes`` and ``adam`` are helpers that they share.
"""
