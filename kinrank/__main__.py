"""Entry point for ``python -m kinrank`` and ``spark-submit``."""

from kinrank.cli import main

if __name__ == "__main__":
    main()
