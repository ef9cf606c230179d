"""Run ``python -m recordferry.llm``, or pass this file to ``spark-submit``."""

from recordferry.llm.cli import main

if __name__ == "__main__":
    main()
