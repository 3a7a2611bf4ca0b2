"""Entry point for ``python -m chattermap`` and for ``spark-submit``."""

from chattermap.cli import main

if __name__ == "__main__":
    main()
