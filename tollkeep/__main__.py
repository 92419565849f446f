"""Entry point for ``python -m tollkeep`` and ``spark-submit``."""

from tollkeep.cli import main

main()
