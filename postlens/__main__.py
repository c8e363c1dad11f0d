"""Entry point for ``python -m postlens``."""

from postlens.cli import main

if __name__ == "__main__":
    main()
