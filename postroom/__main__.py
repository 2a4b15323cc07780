"""Entry point for `python -m postroom` and for `spark-submit`."""

from postroom.cli import main

if __name__ == "__main__":
    main()
