"""Operators that turn raw web documents into training data for language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to whole tables:

- ``html_text``     main text of web pages (line-block distribution)
- ``toxicity``      toxic spans and document scores (conditional random field)
- ``language``      language of words and documents (conditional random field)
- ``decontaminate`` benchmark passages in documents (winnowing)
- ``mixing``        mixing sources to target weights (systematic sampling)
- ``simhash``       near-duplicate documents (SimHash, binary trie self-join)
- ``warc``          web archives with a two-level capture index
- ``licenses``      license notices, exact and with typing errors
- ``line_dedup``    lines repeated across documents (levelled sorted runs)
- ``quality``       quality rules (compression bands)
- ``packing``       training sequences of one length (Karmarkar-Karp differencing)
- ``vector_codes``  short codes for vectors (Lloyd's algorithm with resident members)
- ``source_divergence``  how sources differ in their words (frequent-pattern tree)

``text``, ``components`` and ``crf`` are shared helpers.
"""
