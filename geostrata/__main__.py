"""CLI entry point for ``python -m geostrata`` and ``spark-submit geostrata/__main__.py``."""

from geostrata.cli import main

if __name__ == "__main__":
    main()
