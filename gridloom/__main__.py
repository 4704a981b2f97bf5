"""Entry point for ``python -m gridloom`` and ``spark-submit gridloom/__main__.py``."""

from gridloom.cli import main

if __name__ == "__main__":
    main()
