"""Entry point for `python -m shopperlens` and `spark-submit`."""

from shopperlens.cli import main

if __name__ == "__main__":
    main()
