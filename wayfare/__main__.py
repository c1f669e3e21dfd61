"""Entry point for ``python -m wayfare`` and ``spark-submit``."""

from wayfare.cli import main

main()
