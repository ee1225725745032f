"""Entry point for ``python -m rostermill`` and ``spark-submit``."""

from rostermill.cli import main

if __name__ == "__main__":
    main()
