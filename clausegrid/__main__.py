"""Entry point for `python -m clausegrid` and spark-submit."""

from clausegrid.cli import main

main()
