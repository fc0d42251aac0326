"""Entry point for ``python -m playtide`` and ``spark-submit``."""

from playtide.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
