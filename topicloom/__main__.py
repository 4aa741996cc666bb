"""Run a job with ``python -m topicloom`` or ``spark-submit``."""

from topicloom.cli import main

if __name__ == "__main__":
    main()
