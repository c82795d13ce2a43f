"""Entry point for ``python -m stridebook`` and ``spark-submit``."""

from stridebook.cli import main

if __name__ == "__main__":
    main()
