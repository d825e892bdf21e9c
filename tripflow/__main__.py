"""Entry point for `python -m tripflow` and for `spark-submit tripflow/__main__.py`."""

from tripflow.cli import main

if __name__ == "__main__":
    main()
