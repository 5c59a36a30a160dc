"""Entry point for ``python -m threshmill`` and for spark-submit."""

from threshmill.cli import main

if __name__ == "__main__":
    main()
