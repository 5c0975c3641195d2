"""Command-line interface: ``python -m marginbook.llm <job> --data-dir … [--result …]``."""

from marginbook.cli import main
from marginbook.llm.jobs import JOBS

main(commands=JOBS, program="marginbook.llm")
