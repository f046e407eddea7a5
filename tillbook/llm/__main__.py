"""The command line of the text jobs: ``python -m tillbook.llm <job> <data_dir> [options]``."""

from tillbook.cli import main

if __name__ == "__main__":
    main(areas=["llm"])
