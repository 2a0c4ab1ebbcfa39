"""Run a job with ``python -m linkloom`` or with ``spark-submit``."""

from linkloom.cli import main

if __name__ == "__main__":
    main()
