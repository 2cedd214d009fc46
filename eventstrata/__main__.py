"""Entry point for `python -m eventstrata` and for spark-submit."""

from eventstrata.cli import main

if __name__ == "__main__":
    main()
