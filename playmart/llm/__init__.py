"""Text and embedding preprocessing for language model training.

Filtering: :mod:`quality`, :mod:`url_filter`. Deduplication: :mod:`near_dedup`,
:mod:`paragraph_dedup`, :mod:`suffix_dedup`. Tokens: :mod:`piece_encoding`, :mod:`token_counts`,
:mod:`packing`. Layout and search: :mod:`sharding`, :mod:`kd_search`.

Nothing else in the library depends on this package.
"""
