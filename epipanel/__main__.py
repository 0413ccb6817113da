"""CLI entry point for ``python -m epipanel`` and ``spark-submit``."""

from epipanel.cli import main

if __name__ == "__main__":
    main()
