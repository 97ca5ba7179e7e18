"""Preparing training corpora: near-duplicates, search, archives, secrets, mixing, packing.

Each module holds one operator with a DataFrame interface; `jobs` applies them to the
tables of a folder.
"""
