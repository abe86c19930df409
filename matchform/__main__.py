"""Entry point for ``python -m matchform``."""

from matchform.cli import main

main()
