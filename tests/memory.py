"""Test helper for measuring peak memory usage."""

import tracemalloc


def peak_bytes(func) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while ``func`` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
