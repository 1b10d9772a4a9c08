"""CLI entry point for ``python -m unwide`` and ``spark-submit``."""

from unwide.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
