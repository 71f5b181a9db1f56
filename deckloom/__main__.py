"""Entry point for `python -m deckloom` and for spark-submit."""

from deckloom.cli import main

if __name__ == "__main__":
    main()
