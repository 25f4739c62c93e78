"""CLI entry point for ``python -m residuum`` and ``spark-submit``."""

from residuum.cli import main

if __name__ == "__main__":
    main()
