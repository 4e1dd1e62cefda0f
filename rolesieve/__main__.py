"""Entry point for ``python -m rolesieve`` and for ``spark-submit``."""

from rolesieve.cli import main

if __name__ == "__main__":
    main()
