"""Text corpus preprocessing for language model training.

Covers filtering, deduplication, tokenization, sequence packing, web archives and vector search.
The rest of the library does not depend on this subpackage.
"""
