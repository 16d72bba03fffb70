"""Training corpus preparation: deduplication, filtering, mixing, pseudonymization, search and token files.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other columns may have any
name; when they are passed through, an output column replaces an input column of the same name. Each operator documents
how it handles nulls, empty texts, ties and duplicate rows. Texts are never truncated, and empty input produces an
empty result.

Spark handles partitioning, grouping and joins. ``kernels`` has the array routines that tasks apply to bounded batches.
"""
