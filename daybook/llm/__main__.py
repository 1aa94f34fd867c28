"""Entry point for ``python -m daybook.llm`` and ``spark-submit``."""

from daybook.llm.cli import main

if __name__ == "__main__":
    main()
