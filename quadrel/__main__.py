"""CLI entry point for ``python -m quadrel``. Also the application file to pass to ``spark-submit``."""

from quadrel.cli import main

if __name__ == "__main__":
    main()
