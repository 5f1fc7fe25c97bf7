"""Operators that prepare text corpora for language model training. Nothing else in the library imports them.

All operators follow three conventions. They read only the columns they specify, so other columns can have any
name. Null text is treated as an empty string. Each task holds one Arrow batch and processes it in small chunks,
so memory usage scales with the longest text rather than the size of the corpus.
"""
