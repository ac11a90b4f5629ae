"""CLI entry point; also the application file for ``spark-submit``."""

from starcast.cli import main

if __name__ == "__main__":
    main()
