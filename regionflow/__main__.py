"""CLI entry point for ``python -m regionflow`` and ``spark-submit``."""

from regionflow.cli import main

if __name__ == "__main__":
    main()
