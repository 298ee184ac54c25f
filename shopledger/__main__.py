"""Entry point for ``python -m shopledger`` and ``spark-submit``."""

from shopledger.cli import main

if __name__ == "__main__":
    main()
