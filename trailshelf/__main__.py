"""Entry point for ``python -m trailshelf`` and ``spark-submit``."""

from trailshelf.cli import main

main()
