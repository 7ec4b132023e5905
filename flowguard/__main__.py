"""Entry point for ``python -m flowguard`` and ``spark-submit``."""

from flowguard.cli import main

if __name__ == "__main__":
    main()
