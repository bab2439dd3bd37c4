"""Run a job from the command line: `python -m rillwork --help`."""

from rillwork.cli import main

if __name__ == "__main__":
    main()
