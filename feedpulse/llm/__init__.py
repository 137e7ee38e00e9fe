"""Operators that prepare text for training language models.

Each module holds one operator with a general DataFrame interface, and a thin
job of ``(spark, data_dir)`` that applies it to the tables of a data folder:

* ``exact_dedup``      – equal texts found by sorting their content.
* ``simhash_dedup``    – near copies by SimHash fingerprints and covering codes.
* ``decontamination``  – benchmark passages found by winnowed fingerprints.
* ``language_id``      – sparse logistic regression on character n-grams.
* ``toxicity``         – votes of the nearest labelled examples.
* ``quality``          – a conditional random field over lines.
* ``personal_data``    – boosted trees over candidate spans.
* ``page_text``        – main text of web pages, by differencing neighbours.
* ``piece_encoding``   – SentencePiece models on the tokenizers library.
* ``token_store``      – token ids in directly addressable codes.
* ``nearest_vectors``  – nearest vectors in windows of space-filling curves.
* ``periodic_runs``    – stretches that repeat themselves, by multi-scale minimizers.
* ``vector_codes``     – short codes for vectors, by Lloyd's rounds over their parts.
"""
