"""Entry point for ``python -m orgweave``."""

from orgweave.cli import main

if __name__ == "__main__":
    main()
