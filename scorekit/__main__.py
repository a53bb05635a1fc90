"""CLI entry point for ``python -m scorekit`` and ``spark-submit``."""

from scorekit.cli import main

if __name__ == "__main__":
    main()
