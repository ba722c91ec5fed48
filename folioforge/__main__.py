"""CLI entry point for ``python -m folioforge`` and ``spark-submit``."""

from folioforge.cli import main

if __name__ == "__main__":
    main()
