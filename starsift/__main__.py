"""Entry point. Run with ``python -m starsift``, or pass this file to ``spark-submit``."""

from starsift.cli import main

if __name__ == "__main__":
    main()
