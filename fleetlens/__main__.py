"""Entry point for ``python -m fleetlens`` and ``spark-submit``."""

from fleetlens.cli import main

main()
