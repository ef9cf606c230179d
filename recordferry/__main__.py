"""Run ``python -m recordferry``, or pass this file to ``spark-submit``."""

from recordferry.cli import main

if __name__ == "__main__":
    main()
