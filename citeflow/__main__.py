"""Entry point for ``python -m citeflow`` and ``spark-submit``."""

from citeflow.cli import main

if __name__ == "__main__":
    main()
