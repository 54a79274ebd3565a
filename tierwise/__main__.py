"""Run a job with ``python -m tierwise`` or ``spark-submit``."""

from tierwise.cli import main

if __name__ == "__main__":
    main()
