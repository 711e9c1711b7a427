"""Entry point for ``python -m keelwatch`` and ``spark-submit``."""

from keelwatch.cli import main

if __name__ == "__main__":
    main()
