"""Entry point for ``python -m holdfast`` and ``spark-submit``."""

from holdfast.cli import main

if __name__ == "__main__":
    main()
