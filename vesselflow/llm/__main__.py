"""Entry point for ``python -m vesselflow.llm``."""

from vesselflow.llm.cli import main

if __name__ == "__main__":
    main()
