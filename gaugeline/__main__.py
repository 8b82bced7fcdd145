"""Entry point for ``python -m gaugeline`` and for ``spark-submit``."""

from gaugeline.cli import main

if __name__ == "__main__":
    main()
