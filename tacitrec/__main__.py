"""CLI entry point for ``python -m tacitrec`` and ``spark-submit``."""

from tacitrec.cli import main

if __name__ == "__main__":
    main()
