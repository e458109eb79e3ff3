"""Entry point for ``python -m hitparade`` and ``spark-submit``."""

from hitparade.cli import main

if __name__ == "__main__":
    main()
