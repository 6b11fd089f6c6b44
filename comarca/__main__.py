"""Entry point for `python -m comarca` and for spark-submit."""

from comarca.cli import main

if __name__ == "__main__":
    main()
