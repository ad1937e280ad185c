"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

- ``warc``: web archives as tables of payload chunks.
- ``quality``: quality filtering with a rule ensemble.
- ``licenses``: licence notice detection.
- ``jaccard`` and ``embedding_dedup``: near-duplicate detection by word shingles and by cosine similarity.
- ``decontamination``: detection of benchmark items in documents, including variants with other numbers and names.
- ``token_counts``, ``pieces`` and ``chat``: token counts, SentencePiece ids and conversations with loss masks.
- ``periodic_runs``: detection and removal of repeating word sequences.
- ``inverted_index`` and ``lexical_search``: BM25 document retrieval.
- ``sharding``: size-balanced sharding.
- ``token_records``: token ids as checksummed binary records, with an index for shuffled reads.
- ``queries``: the operations above, applied to a directory of Parquet tables.
- ``cli``: the operations above, as subcommands of ``python -m pricewatch.llm``.

Document DataFrames have an integer ``doc_id`` and a ``text`` column. Null text is treated as an empty string.
"""
