"""Memory of hashing; the text is made up for the test."""

import tracemalloc

from armscope.llm import hashing


def test_memory_after_hashing_is_small():
    """Workers are used again by later steps, so what hashing keeps adds to their memory."""
    text = "some words " * 300_000
    hashing._powers.cache_clear()
    tracemalloc.start()
    hashing.hash_words([text])
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 8_000_000
