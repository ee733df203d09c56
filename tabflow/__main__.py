"""Command-line entry point."""

from tabflow.cli import main

if __name__ == "__main__":
    main()
