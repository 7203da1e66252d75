"""Entry point for ``python -m barcast`` and ``spark-submit``."""

from barcast.cli import main

if __name__ == "__main__":
    main()
