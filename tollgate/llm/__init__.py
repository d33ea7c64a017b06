"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface; ``queries``
applies them to a folder of tables with production settings. Nothing else in
the library depends on this package.
"""
