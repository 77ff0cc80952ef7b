"""Entry point for ``python -m cohortscope``."""

from cohortscope.cli import main

if __name__ == "__main__":
    main()
