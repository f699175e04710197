"""Command-line entry point."""

from heatrun.cli import main

if __name__ == "__main__":
    main()
