"""CLI entry point for the corpus jobs: `python -m shortlist.llm JOB DATA_DIR [options]`."""

from collections.abc import Sequence

from shortlist import cli


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, packages=["llm"])


if __name__ == "__main__":
    main()
