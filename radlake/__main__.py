"""Entry point for ``python -m radlake`` and ``spark-submit``."""

from radlake.cli import main

if __name__ == "__main__":
    main()
