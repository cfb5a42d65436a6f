"""Run a corpus job by name: ``python -m panelcast.llm NAME --data DIR [--output DIR]``."""

from panelcast.cli import main
from panelcast.llm import queries

main(offered={name: getattr(queries, name) for name in queries.__all__})
