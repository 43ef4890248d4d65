"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and one job of
``(spark, tables_dir)`` that applies it to a whole table:

* ``quality_rules``      threshold rules over plain text statistics
* ``quality_classifier`` regularised quadratic discriminant
* ``ngram_join``         near duplicates by word 5-grams
* ``secret_scan``        credentials by pattern and by entropy
* ``personal_data``      personal data, and terms that give it away
* ``source_mixing``      mixing sources to target weights
* ``url_filter``         host and path rules in a Bloom filter cascade
* ``token_counts``       token counts of every prefix
* ``sequence_packing``   packing token sequences to a fixed length
* ``vector_search``      approximate nearest neighbours
* ``exact_dedup``        exact duplicates across batches, screened by static filters
* ``merkle_manifest``    a dataset's digest, and proofs for each of its rows
* ``filter_audit``       what filters remove in every order
"""
