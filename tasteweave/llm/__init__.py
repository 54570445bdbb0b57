"""Text preprocessing for language-model training: filtering, deduplication, scans, archives and packing.

Nothing else in the library depends on this subpackage.
"""
