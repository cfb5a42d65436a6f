"""Entry point of ``python -m panelcast``."""

from panelcast.cli import main

main()
