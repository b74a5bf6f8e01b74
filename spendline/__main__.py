"""Entry point for ``python -m spendline`` and ``spark-submit``."""

from spendline.cli import main

if __name__ == "__main__":
    main()
