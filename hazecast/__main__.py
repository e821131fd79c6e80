"""CLI entry point for ``python -m hazecast`` and ``spark-submit``."""

from hazecast.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
