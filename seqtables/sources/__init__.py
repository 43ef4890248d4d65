"""Readers for file corpora, bundles, split big files and folder listings."""
