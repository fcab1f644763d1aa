"""Operators for preparing language-model training data at corpus scale.

``quality`` and ``language`` classify documents, ``url_filter`` and ``html_text``
handle crawled pages, ``similar_texts`` and ``repeated_text`` find near copies and
repeated passages, ``edit_fingerprint`` makes fingerprints, ``vector_search``
searches embeddings, ``mixing`` and ``packing`` build the training mix.  ``jobs``
has one function per query over a folder of tables.
"""
