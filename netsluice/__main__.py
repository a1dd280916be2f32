"""Entry point for `python -m netsluice` and `spark-submit`."""

from netsluice.cli import main

if __name__ == "__main__":
    main()
