"""Entry point for ``python -m paysieve``."""

from paysieve.cli import main

main()
