"""CLI entry point for running the package as a module or with `spark-submit`."""

from wardhouse.cli import main

if __name__ == "__main__":
    main()
