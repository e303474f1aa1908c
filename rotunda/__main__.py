"""Entry point for ``python -m rotunda`` and ``spark-submit``."""

from rotunda.cli import main

if __name__ == "__main__":
    main()
