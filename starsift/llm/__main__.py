"""Run with ``python -m starsift.llm``, or pass this file to ``spark-submit``."""

from starsift.llm.cli import main

if __name__ == "__main__":
    main()
