"""CLI entry point for ``python -m closebell`` and ``spark-submit``."""

from closebell.cli import main

if __name__ == "__main__":
    main()
