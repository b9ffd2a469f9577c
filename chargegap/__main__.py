"""CLI entry point for ``python -m chargegap`` and ``spark-submit``."""

from chargegap.cli import main

if __name__ == "__main__":
    main()
