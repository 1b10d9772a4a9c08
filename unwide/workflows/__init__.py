"""End-to-end workflows combining operators with file I/O. Those that write output are resumable."""
